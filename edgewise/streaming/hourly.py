"""Valid edges per domain and hour of assertion, counted from the feed as a stream.

Two streaming queries share the de-duplicated, validated feed:

* the count query groups on-time records by domain and the UTC hour of
  ``asserted_at``; it runs in complete mode and each batch replaces the
  result table as a whole, so a replayed batch rewrites the same answer;
* the side query appends late records (received more than 24 hours after
  assertion) to a Parquet side table through the exactly-once file sink.

Progress and aggregation state live in each query's checkpoint, so a stop
and restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgewise.functions.text import relation_domain
from edgewise.sources.store import VersionedTable
from edgewise.streaming.ingest import feed_stream

LATE_AFTER_MICROS = 24 * 3600 * 1_000_000
HOUR_MICROS = 3600 * 1_000_000


def valid_on_stream(spark: SparkSession, source: str, relation_dict: DataFrame,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    declared = F.broadcast(relation_dict.select("relation").dropDuplicates())
    feed = feed_stream(spark, source, max_files_per_trigger)
    valid = (feed.where(F.col("head").isNotNull() & F.col("tail").isNotNull())
             .join(declared, "relation", "left_semi"))
    delay = F.unix_micros("received_at") - F.unix_micros("asserted_at")
    return valid.withColumn("late", delay > F.lit(LATE_AFTER_MICROS))


def hour_of(ts: str):
    """UTC hour of a timestamp, truncated, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def start_hourly(spark: SparkSession, source: str, relation_dict: DataFrame, result: VersionedTable, late_dir: str,
                 checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    stream = valid_on_stream(spark, source, relation_dict, max_files_per_trigger)
    counts = (stream.where(~F.col("late"))
              .groupBy(relation_domain("relation").alias("domain"), hour_of("asserted_at").alias("window_start"))
              .agg(F.count("*").alias("n_edges")))

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        result.commit(batch.select("domain", "window_start", "n_edges"))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")

    count_q = trig(counts.writeStream.outputMode("complete").foreachBatch(replace_result)
                   .option("checkpointLocation", f"{checkpoint}/counts")).start()
    late_q = trig(stream.where(F.col("late")).drop("late").writeStream.format("parquet")
                  .option("path", late_dir).option("checkpointLocation", f"{checkpoint}/late")).start()
    return count_q, late_q
