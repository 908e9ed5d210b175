"""Streaming jobs over the feed, run to completion over what has arrived.

Each job keeps its checkpoint and output under the shared folder, keyed by
the input folder; running a job again resumes from its checkpoint, processes
only new feed files, and returns the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.plans.common import load
from edgewise.session import table_path
from edgewise.sources.store import VersionedTable
from edgewise.sources.tables import location_key, table_location
from edgewise.streaming import hourly, ingest


def run_ingest(spark: SparkSession, source: str, relation_dict: DataFrame, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over everything available under ``source``; return the clean table."""
    qs = ingest.start_ingest(spark, source, relation_dict, f"{root}/triples", f"{root}/quarantine",
                             f"{root}/checkpoint", available_now=True, max_files_per_trigger=max_files_per_trigger)
    for q in qs:
        q.awaitTermination()
    return ingest.read_clean(spark, f"{root}/triples")


def feed_source(base: str) -> str:
    """The feed file of an input folder as a stream source path.

    A file stream source watches a directory, so the file is named through
    a glob: new files matching it are picked up as they land.
    """
    loc = table_location(base, "kg_assertions")
    return loc[:-len("parquet")] + "[p]arquet*"


def ingest_triples_stream(spark: SparkSession, base: str) -> DataFrame:
    """The clean triple table maintained from the feed read as a stream."""
    root = table_path(spark, f"stream-ingest-{location_key(base)}")
    return run_ingest(spark, feed_source(base), load(spark, base).relation_dict, root)


def run_hourly(spark: SparkSession, source: str, relation_dict: DataFrame, root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly count streams over everything available; return the counts."""
    result = VersionedTable(spark, f"{root}/counts")
    qs = hourly.start_hourly(spark, source, relation_dict, result, f"{root}/late", f"{root}/checkpoint",
                             available_now=True, max_files_per_trigger=max_files_per_trigger)
    for q in qs:
        q.awaitTermination()
    out = result.read()
    if out is None:
        return spark.createDataFrame([], "domain string, window_start timestamp, n_edges long")
    return out.select("domain", "window_start", F.col("n_edges").cast("long"))


def streaming_domain_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """On-time valid edges per domain and UTC hour of assertion, from the feed as a stream."""
    root = table_path(spark, f"stream-hourly-{location_key(base)}")
    return run_hourly(spark, feed_source(base), load(spark, base).relation_dict, root)


# Batch statements of the same final results, for the tests.
INGEST_TRIPLES_STREAM_SQL = """WITH feed AS (SELECT DISTINCT * FROM kg_assertions)
SELECT edge_id, head, relation, tail, source, asserted_at, received_at FROM feed
WHERE head IS NOT NULL AND tail IS NOT NULL AND relation IN (SELECT relation FROM relation_dict)"""

STREAMING_DOMAIN_HOURLY_COUNTS_SQL = """WITH feed AS (SELECT DISTINCT * FROM kg_assertions),
v AS (SELECT * FROM feed WHERE head IS NOT NULL AND tail IS NOT NULL AND relation IN (SELECT relation FROM relation_dict)
      AND epoch_us(received_at) - epoch_us(asserted_at) <= 86400000000)
SELECT split_part(relation, '/', 2) AS domain, make_timestamptz(floor(epoch_us(asserted_at) / 3600000000)::BIGINT * 3600000000) AS window_start,
       count(*) AS n_edges
FROM v GROUP BY 1, 2"""
