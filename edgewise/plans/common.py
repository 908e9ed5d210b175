"""Shared building blocks of the query plans and of their DuckDB oracle SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import triples as tr
from edgewise.session import shared_root
from edgewise.sources.tables import Location, Tables


def load(spark: SparkSession, base: Location) -> Tables:
    """The input tables of ``base``; also makes sure the session has a shared checkpoint folder."""
    shared_root(spark)
    return Tables(spark, base)


def valid(spark: SparkSession, base: Location, columns: list[str] = tr.TRIPLE_COLUMNS) -> DataFrame:
    """Valid triples of the feed: one row per edge_id, with domain."""
    t = load(spark, base)
    return tr.valid_triples(t.kg_assertions, t.relation_dict, columns)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column DataFrame (a bounded result)."""
    row = df.first()
    return None if row is None else row[0]


# DuckDB CTEs shared by oracle SQL. Copies of a record are identical, so
# DISTINCT * keeps one row per edge_id.
FEED_CTE = "feed AS (SELECT DISTINCT * FROM kg_assertions)"
VALID_CTE = (FEED_CTE + ",\nvalid AS (SELECT f.*, split_part(f.relation, '/', 2) AS domain FROM feed f "
             "WHERE f.head IS NOT NULL AND f.tail IS NOT NULL "
             "AND f.relation IN (SELECT relation FROM relation_dict))")
EDGES_CTE = VALID_CTE + ",\nedges AS (SELECT DISTINCT head, relation, tail FROM valid)"
# Element 1 of a split on '/', null without a slash.
PATH_ELEMENT_SQL = "CASE WHEN {c} LIKE '%/%' THEN split_part({c}, '/', 2) END"
