"""edgewise: label the edges of a knowledge graph from entity text, on Spark.

The library reads a triple feed and entity descriptions, validates and cleanses
them, profiles them, encodes text, trains a coarse domain classifier and
per-domain relation specialists, lays their answers over an earlier model's
guesses, and analyses the entity graph. Every job is a DataFrame plan; only
small fitted state and scalar figures ever reach the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
