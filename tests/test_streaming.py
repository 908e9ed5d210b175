import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from edgewise.plans import streams
from edgewise.sources.tables import SCHEMAS
from oracle import assert_matches_sql


def test_ingest_stream_matches_batch(spark, sf001):
    assert_matches_sql(streams.ingest_triples_stream(spark, sf001), sf001, streams.INGEST_TRIPLES_STREAM_SQL)


def test_hourly_stream_matches_batch(spark, sf001):
    assert_matches_sql(streams.streaming_domain_hourly_counts(spark, sf001), sf001,
                       streams.STREAMING_DOMAIN_HOURLY_COUNTS_SQL)


def _feed_rows():
    # Made-up feed records for the test: copies, an unknown relation, a late record.
    t0 = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(1, 13):
        rows.append((i, f"/m/h{i % 4}", "/a/x/y" if i % 3 else "/b/x/z", f"/m/t{i % 5}", "crowd",
                     t0 + dt.timedelta(minutes=20 * i), t0 + dt.timedelta(minutes=20 * i + 5)))
    rows.append((13, "/m/h1", "/A/X/Y", "/m/t1", "crowd", t0, t0 + dt.timedelta(minutes=1)))
    rows.append((14, "/m/h2", "/a/x/y", "/m/t2", "crowd", t0, t0 + dt.timedelta(days=3)))
    return rows


def test_restart_resumes_without_loss_or_duplicates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "feed")
    schema = SCHEMAS["kg_assertions"]
    rows = sorted(_feed_rows(), key=lambda r: r[6])
    rd = spark.createDataFrame([("/a/x/y",), ("/b/x/z",)], "relation string")
    first, second = rows[:8], rows[8:] + [rows[2], rows[3]]  # the last two are re-delivered copies
    for i, chunk in enumerate([first[:4], first[4:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{src}/part{i}")
    out1 = streams.run_ingest(spark, f"{src}/*", rd, f"{root}/ingest", max_files_per_trigger=1)
    assert out1.count() == 7  # edge 13 names an unknown relation
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{src}/part9")
    out2 = streams.run_ingest(spark, f"{src}/*", rd, f"{root}/ingest", max_files_per_trigger=1)
    got = sorted(r["edge_id"] for r in out2.collect())
    assert got == [i for i in range(1, 13)] + [14]
    hourly = streams.run_hourly(spark, f"{src}/*", rd, f"{root}/hourly", max_files_per_trigger=1)
    assert hourly.agg(F.sum("n_edges")).first()[0] == 12
    late = spark.read.parquet(f"{root}/hourly/late")
    assert [r["edge_id"] for r in late.collect()] == [14]
