"""Seeded pair hashing: train, validation and test splits and cross-validation folds.

The hash depends only on the pair's text, never on partitioning or row order,
so every copy of a pair lands in the same split on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
# Split thresholds on the 32-bit pair hash: below TEST_BELOW is test (~20%),
# below VALIDATION_BELOW is validation (~16%), the rest is train (~64%).
TEST_BELOW = 858993459
VALIDATION_BELOW = 1546188227


def pair_hash(head: Column | str, tail: Column | str, seed: int = SEED) -> Column:
    """First 8 hex digits of MD5('seed|head|tail'), nulls as empty, as an unsigned integer."""
    h = F.col(head) if isinstance(head, str) else head
    t = F.col(tail) if isinstance(tail, str) else tail
    key = F.concat_ws("|", F.lit(str(seed)), F.coalesce(h, F.lit("")), F.coalesce(t, F.lit("")))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def split_of(hash_col: Column) -> Column:
    """'test', 'validation' or 'train' from a pair hash."""
    return (F.when(hash_col < TEST_BELOW, "test")
            .when(hash_col < VALIDATION_BELOW, "validation")
            .otherwise("train"))


def fold_of(hash_col: Column, k: int) -> Column:
    """Cross-validation fold of a pair hash."""
    return F.pmod(hash_col, F.lit(k)).cast("int")


# The same hash in DuckDB, for oracle SQL: {h} and {t} are column expressions.
PAIR_HASH_SQL = "CAST(('0x' || substr(md5('42|' || coalesce({h}, '') || '|' || coalesce({t}, '')), 1, 8)) AS UBIGINT)"
