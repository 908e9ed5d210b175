"""Declared schemas of the input tables and a validating reader.

Every table is read with its declared column types; a missing required
column fails the read instead of silently turning into nulls.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "kg_assertions": T.StructType([
        T.StructField("edge_id", L), T.StructField("head", S), T.StructField("relation", S),
        T.StructField("tail", S), T.StructField("source", S),
        T.StructField("asserted_at", TS), T.StructField("received_at", TS),
    ]),
    "entity_text_short": T.StructType([T.StructField("entity", S), T.StructField("text", S)]),
    "entity_text_long": T.StructType([T.StructField("entity", S), T.StructField("text", S)]),
    "holdout_pairs": T.StructType([
        T.StructField("pair_id", L), T.StructField("head", S), T.StructField("relation", S), T.StructField("tail", S),
    ]),
    "baseline_guesses": T.StructType([
        T.StructField("line_no", L), T.StructField("head", S), T.StructField("relation", S), T.StructField("tail", S),
    ]),
    "feed_guesses": T.StructType([
        T.StructField("guess_id", L), T.StructField("head", S), T.StructField("relation", S), T.StructField("tail", S),
    ]),
    "train_history": T.StructType([
        T.StructField("run_id", L), T.StructField("model", S), T.StructField("domain", S), T.StructField("round", I),
        T.StructField("split", S), T.StructField("metric", S), T.StructField("value", D),
        T.StructField("logged_at", TS),
    ]),
    "keyword_rules": T.StructType([
        T.StructField("rule_id", L), T.StructField("keyword", S), T.StructField("domain", S),
    ]),
    "relation_dict": T.StructType([T.StructField("relation", S)]),
}

TEXT_KINDS = {"short": "entity_text_short", "long": "entity_text_long"}


class MissingColumnError(ValueError):
    """A required column is absent from an input table."""


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns with their declared types, failing on a missing one."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Where input tables lie: a folder that holds NAME.parquet for each, or a path for each name.
Location = str | Mapping[str, str]


def table_location(base: Location, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet" if isinstance(base, str) else base[name]


def location_key(base: Location) -> str:
    """A short name for a set of inputs, to keep what was made from them apart from the rest."""
    return hashlib.sha1((base if isinstance(base, str) else repr(sorted(base.items()))).encode()).hexdigest()[:12]


def read_table(spark: SparkSession, base: Location, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return conform(spark.read.parquet(table_location(base, name)), SCHEMAS[name], name)


class Tables:
    """Lazy access to a set of input tables."""

    def __init__(self, spark: SparkSession, base: Location):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def text(self, kind: str) -> DataFrame:
        return read_table(self.spark, self.base, TEXT_KINDS[kind])
