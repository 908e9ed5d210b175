"""Token vocabulary and id encoding.

Pair text is head text, a space, tail text, so its tokens are the head text's
tokens followed by the tail text's. Both the vocabulary counts and the id
encoding therefore work on each distinct description once and join the
results to edges by entity, instead of tokenising a description again for
every edge that touches it (a hub entity touches a large share of all edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions.text import tokenize

MAX_WORDS = 100_000


def example_weights(triples: DataFrame, texts: DataFrame) -> DataFrame:
    """(entity, w): how many pair-text examples include each of the entity's text rows.

    An example is one combination of a head text row and a tail text row of
    a triple, both non-null; so each head text row of a triple appears once
    per non-null tail text row, and the other way round.
    """
    rows = texts.where(F.col("text").isNotNull()).groupBy("entity").agg(F.count("*").alias("c"))
    pairs = triples.groupBy("head", "tail").agg(F.count("*").alias("m"))
    by_tail = pairs.join(rows.withColumnRenamed("entity", "tail"), "tail")
    as_head = by_tail.groupBy(F.col("head").alias("entity")).agg(F.sum(F.col("m") * F.col("c")).alias("w"))
    by_head = pairs.join(rows.withColumnRenamed("entity", "head"), "head")
    as_tail = by_head.groupBy(F.col("tail").alias("entity")).agg(F.sum(F.col("m") * F.col("c")).alias("w"))
    return as_head.unionByName(as_tail).groupBy("entity").agg(F.sum("w").alias("w"))


def token_counts(triples: DataFrame, texts: DataFrame) -> DataFrame:
    """(token, n): total occurrences of each token in the pair texts of ``triples``."""
    weights = example_weights(triples, texts)
    weighted = texts.where(F.col("text").isNotNull()).join(weights, "entity")
    return (weighted.select(F.explode(tokenize("text")).alias("token"), "w")
            .groupBy("token").agg(F.sum("w").alias("n")))


def fit_vocabulary(counts: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """(token, n, token_id): id 1 for the most frequent token, ties by token; ids below ``max_words``.

    The top-k runs per partition before one bounded merge, so the global
    ranking window only ever sees ``max_words - 1`` rows.
    """
    order = [F.desc("n"), F.asc("token")]
    top = counts.orderBy(*order).limit(max_words - 1)
    return top.withColumn("token_id", F.row_number().over(Window.orderBy(*order)).cast("int"))


def encode_texts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(entity, text, ids) for each distinct non-null text: known token ids in text order.

    The vocabulary has at most ``MAX_WORDS`` rows, a fixed bound, so it is
    broadcast; each group of the final aggregate is one text's tokens.
    """
    distinct_texts = texts.where(F.col("text").isNotNull()).select("entity", "text").distinct()
    toks = distinct_texts.select("entity", "text", F.posexplode_outer(tokenize("text")).alias("pos", "token"))
    vocab = F.broadcast(vocabulary.select("token", "token_id"))
    joined = toks.join(vocab, "token", "left")
    grouped = joined.groupBy("entity", "text").agg(
        F.sort_array(F.collect_list(F.when(F.col("token_id").isNotNull(), F.struct("pos", "token_id")))).alias("_p"))
    return grouped.select("entity", "text", F.transform("_p", lambda x: x["token_id"]).alias("ids"))
