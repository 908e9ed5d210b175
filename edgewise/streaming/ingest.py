"""Keep the clean triple table up to date from the feed read as a stream.

The feed arrives in ``received_at`` order. A re-delivered copy is identical to
its original, including ``received_at``, so de-duplicating on
(edge_id, received_at) behind a watermark on ``received_at`` is exact: a copy
either meets its original in the de-dup state, or arrives after the watermark
has passed its timestamp and is dropped as late, which only copies can be.
The watermark keeps the state bounded however long the feed runs.

Each micro-batch is validated against the relation dictionary (a small
static table joined to the stream) and appended to the clean table or the
quarantine table through Spark's Parquet file sink. After a stop, Spark
replays the last uncommitted batch from the checkpoint and the sink's commit
log ignores any files of the unfinished attempt: nothing is lost and nothing
is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewise.operators import triples as tr
from edgewise.sources.tables import SCHEMAS

DEDUP_DELAY = "1 hour"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files with the declared schema, copies removed."""
    reader = spark.readStream.schema(SCHEMAS["kg_assertions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source)
            .withWatermark("received_at", DEDUP_DELAY)
            .dropDuplicates(["edge_id", "received_at"]))


def start_ingest(spark: SparkSession, source: str, relation_dict: DataFrame, table_dir: str, quarantine_dir: str,
                 checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the ingest queries: valid records to ``table_dir``, failing ones (with reason) to ``quarantine_dir``.

    Both use Spark's Parquet file sink, whose commit log makes each
    micro-batch visible exactly once; readers of the folders see only
    committed files.
    """
    declared = relation_dict.select("relation").dropDuplicates()
    checked = tr.with_reason(feed_stream(spark, source, max_files_per_trigger), declared)
    outputs = [
        (checked.where(F.col("reason").isNull()).select(*tr.FEED_COLUMNS), table_dir, "clean"),
        (checked.where(F.col("reason").isNotNull()).select(*tr.FEED_COLUMNS, "reason"), quarantine_dir, "quarantine"),
    ]
    queries = []
    for df, path, name in outputs:
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        queries.append(writer.start())
    return queries


def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean triple table written by the ingest query (committed files only)."""
    return spark.read.schema(SCHEMAS["kg_assertions"]).parquet(table_dir).select(*tr.FEED_COLUMNS)
