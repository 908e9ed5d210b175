"""Mix sources to target weights by systematic sampling.

A source with target T and size S gives each of its documents T / S expected
copies. The documents of a source stand in one line, ordered by size; the
running sum of expected copies starts at one random offset, and a document is
taken once for every integer that its step crosses. As neighbours in the line
have like sizes, the words taken differ from the target by about one document.

The line is never sorted in one task. Its order is (size, hash bucket, hash of
the id), so a document's place is the count of smaller sizes, plus that of
earlier buckets of its size, plus its place in its own bucket.

Defined cases: a null or empty text has size 0 and adds nothing to a target;
a null source is a source of its own and stands last; rows that repeat an id are
separate documents; no rows give no rows. Columns of the input are carried in the
struct ``doc``, so their names cannot clash with those added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BUCKETS = 64
SOURCE_KEY = ["source_name", "source_missing"]


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source of ``sizes`` (source key, source_size).

    The total is ``share`` times all words, dealt by weight. A source takes at
    most ``max_repeats`` times its size and the excess is dealt again by weight.
    With sources ordered by the level at which they fill up, the level that each
    would leave for itself and those after it rises until no later source is
    above its limit, then falls: its highest value is the answer.
    """
    named = Window.orderBy("source_missing", "source_name")
    level = Window.orderBy("fills_at", "source_missing", "source_name")
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes
              .withColumn("weight", F.element_at(cycle, ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("fills_at", F.col("most") / F.col("weight")))
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    after = level.rowsBetween(0, Window.unboundedFollowing)
    filled = (ranked
              .withColumn("left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              .withColumn("water", F.col("left") / F.sum("weight").over(after))
              .withColumn("level", F.max("water").over(everything)))
    target = F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most"))
    return filled.select(*SOURCE_KEY, "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, size: str | Column, doc_id: str = "doc_id", source: str = "source",
             weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = TOTAL_SHARE,
             max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """One row per document: doc (the input row), size, source_size, target, copies."""
    order = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col(source), F.lit("")).alias("source_name"),
        F.col(source).isNull().alias("source_missing"), (F.col(size) if isinstance(size, str) else size).alias("size"),
        F.pmod(order, F.lit(BUCKETS)).alias("bucket"), order.alias("place"))
    stratum = [*SOURCE_KEY, "size", "bucket"]
    strata = rows.groupBy(*stratum).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    sizes = strata.groupBy(*SOURCE_KEY, "size").agg(F.sum("n").alias("n"))
    targets = source_targets(sizes.groupBy(*SOURCE_KEY).agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share, max_repeats)
    earlier = Window.unboundedPreceding, -1
    by_size = Window.partitionBy(*SOURCE_KEY).orderBy("size").rowsBetween(*earlier)
    by_bucket = Window.partitionBy(*SOURCE_KEY, "size").orderBy("bucket").rowsBetween(*earlier)
    smaller = (sizes.select(*SOURCE_KEY, "size", F.coalesce(F.sum("n").over(by_size), F.lit(0)).alias("smaller"))
               .join(targets, SOURCE_KEY))
    lines = (strata.select(*stratum, F.coalesce(F.sum("n").over(by_bucket), F.lit(0)).alias("earlier"))
             .join(smaller, [*SOURCE_KEY, "size"]))

    in_bucket = Window.partitionBy(*stratum).orderBy("place", F.col(f"doc.{doc_id}"))
    rank = F.col("smaller") + F.col("earlier") + F.col("in_bucket")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_name", "source_missing"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    crossed = F.floor(rate * rank + offset) - F.floor(rate * (rank - 1) + offset)
    return (rows.withColumn("in_bucket", F.row_number().over(in_bucket)).join(lines, stratum)
            .select("doc", "size", "source_size", "target", F.least(crossed, F.lit(max_repeats)).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as many times as it is taken, with their own columns."""
    plan = plan_mix(docs, word_count(text), **options)
    taken = plan.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return taken.select("doc.*")

