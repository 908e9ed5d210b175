"""The triple feed: collapse re-delivered records, validate, cleanse.

A feed record is identified by ``edge_id``; re-delivered copies are identical
in every column, so distinct rows are distinct records. That is a hash aggregate
(map-side combine, uniform key, no skew), and filters reach the scan through it. Validation is a semi-join against the declared relation
dictionary, a small fixed table that the planner broadcasts by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.text import relation_domain, trim_white

FEED_COLUMNS = ["edge_id", "head", "relation", "tail", "source", "asserted_at", "received_at"]
TRIPLE_COLUMNS = FEED_COLUMNS[:4]


def feed_records(assertions: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """One row per edge_id with the given columns, which must include ``edge_id``.

    Name only the columns in use: the scan reads, and the shuffle carries, all of them.
    """
    return assertions.select(*columns).distinct()


def with_reason(records: DataFrame, relation_dict: DataFrame) -> DataFrame:
    """Attach the first failing check, or null for a valid record.

    Checks in order: null head, null tail, null relation, relation not
    declared (byte for byte).
    """
    declared = relation_dict.select(F.col("relation").alias("_declared")).dropDuplicates()
    joined = records.join(declared, records["relation"] == declared["_declared"], "left")
    reason = (F.when(F.col("head").isNull(), "null_head")
              .when(F.col("tail").isNull(), "null_tail")
              .when(F.col("relation").isNull(), "null_relation")
              .when(F.col("_declared").isNull(), "unknown_relation"))
    return joined.withColumn("reason", reason).drop("_declared")


def valid_records(records: DataFrame, relation_dict: DataFrame) -> DataFrame:
    """Records with non-null head and tail and a declared relation.

    A semi-join keeps each record once however often the dictionary repeats
    a relation, so the dictionary needs no de-duplication first.
    """
    return (records.where(F.col("head").isNotNull() & F.col("tail").isNotNull())
            .join(relation_dict.select("relation"), "relation", "left_semi"))


def valid_triples(assertions: DataFrame, relation_dict: DataFrame, columns: list[str] = TRIPLE_COLUMNS) -> DataFrame:
    """One row per valid edge_id with its domain (text between the first two slashes)."""
    return (valid_records(feed_records(assertions, columns), relation_dict)
            .withColumn("domain", relation_domain("relation")))


def invalid_records(assertions: DataFrame, relation_dict: DataFrame) -> DataFrame:
    """One row per failing edge_id with its feed columns and first failing check."""
    return (with_reason(feed_records(assertions), relation_dict)
            .where(F.col("reason").isNotNull())
            .select(*FEED_COLUMNS, "reason"))


def distinct_edges(valid: DataFrame) -> DataFrame:
    """Distinct (head, relation, tail) of valid triples."""
    return valid.select("head", "relation", "tail").distinct()


def edge_table(valid: DataFrame) -> DataFrame:
    """One row per distinct valid triple with its record count and first assertion time.

    ``valid`` holds one row per edge_id, so counting rows counts records.
    """
    return (valid.groupBy("head", "relation", "tail")
            .agg(F.count("*").alias("n_records"),
                 F.min("asserted_at").alias("first_asserted_at"),
                 F.min("edge_id").alias("first_edge_id")))


def cleanse_triples(assertions: DataFrame, relation_dict: DataFrame) -> DataFrame:
    """Trim keys, drop bad rows and keep one row per distinct triple."""
    declared = relation_dict.select("relation")
    trimmed = assertions.select(
        "edge_id", "asserted_at",
        trim_white("head").alias("head"), trim_white("relation").alias("relation"),
        trim_white("tail").alias("tail"))
    kept = (trimmed.where((F.length("head") > 0) & (F.length("tail") > 0))
            .join(declared, "relation", "left_semi"))
    return (kept.groupBy("head", "relation", "tail")
            .agg(F.min("edge_id").alias("first_edge_id"),
                 F.count_distinct("edge_id").alias("n_records"),
                 F.min("asserted_at").alias("first_asserted_at")))
