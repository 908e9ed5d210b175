"""Entity descriptions: tag by kind, tokenise, cleanse, profile.

Entities are looked up by exact id everywhere. Work that depends only on an
entity's text (tokenising, normalising) is done once per text row and joined
to edges afterwards, never once per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.text import normalize_space, tokenize


def tag_kind(short: DataFrame, long: DataFrame) -> DataFrame:
    """One table (kind, entity, text) of both description tables, rows as given."""
    return (short.select(F.lit("short").alias("kind"), "entity", "text")
            .unionByName(long.select(F.lit("long").alias("kind"), "entity", "text")))


def entity_tokens(texts: DataFrame) -> DataFrame:
    """(kind, entity, tokens) for every text row, repeats kept."""
    return texts.select("kind", "entity", tokenize("text").alias("tokens"))


def described(texts: DataFrame) -> DataFrame:
    """Distinct entities that have at least one non-null text."""
    return texts.where(F.col("text").isNotNull()).select("entity").distinct()


def cleanse_entity_text(texts: DataFrame) -> DataFrame:
    """One normalised text per (kind, entity), the most frequent, dropping blank texts.

    Ties go to the longer text, then the smallest in binary order. A group is
    one entity's distinct texts, so its size is bounded by that entity's rows.
    """
    norm = (texts.select("kind", trim_entity("entity").alias("entity"), normalize_space("text").alias("text"))
            .where(F.col("text").isNotNull() & (F.length("text") > 0)))
    per_text = norm.groupBy("kind", "entity", "text").agg(F.count("*").alias("n"))
    grouped = (per_text
               .groupBy("kind", "entity")
               .agg(F.sum("n").alias("n_rows"),
                    F.max(F.struct("n", F.length("text").alias("len"))).alias("_top"),
                    F.collect_list(F.struct("n", F.length("text").alias("len"), "text")).alias("_cands")))
    top = F.col("_top")
    chosen = F.array_min(F.transform(
        F.filter("_cands", lambda c: (c["n"] == top["n"]) & (c["len"] == top["len"])),
        lambda c: c["text"]))
    return grouped.select("kind", "entity", chosen.alias("text"), "n_rows")


def trim_entity(entity):
    """Trim surrounding white space (space, tab, CR, LF, no-break space) from an entity id."""
    return F.regexp_replace(entity, "^[ \\t\\r\\n\\u00a0]+|[ \\t\\r\\n\\u00a0]+$", "")


def text_conflicts(texts: DataFrame) -> DataFrame:
    """(kind, entity) with at least two rows: row count, distinct non-null texts, any null."""
    return (texts.groupBy("kind", "entity")
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct("text").alias("n_distinct_texts"),
                 F.max(F.col("text").isNull()).alias("has_null"))
            .where(F.col("n_rows") >= 2))


def length_quantiles(texts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per kind: text count, approximate p50/p90/p99 of code-point length, exact max."""
    lengths = texts.where(F.col("text").isNotNull()).select("kind", F.length("text").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("kind")
            .agg(F.count("*").alias("n_texts"), q.alias("_q"), F.max("len").cast("long").alias("max_length"))
            .select("kind", "n_texts",
                     F.col("_q")[0].cast("long").alias("p50"),
                     F.col("_q")[1].cast("long").alias("p90"),
                     F.col("_q")[2].cast("long").alias("p99"),
                     "max_length"))
