"""Training-log cleaning and round selection.

A series is (run_id, model, domain) with null domains equal; Spark's grouping
and window partitioning already treat nulls as one key. Every window here is
partitioned by series, so a group holds only one series' few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["run_id", "model", "domain"]
KEY = SERIES + ["round", "split", "metric"]
COLUMNS = KEY + ["value", "logged_at"]


def latest(history: DataFrame) -> DataFrame:
    """Per key the row with the latest logged_at; ties to the largest value (null lowest, NaN highest).

    Spark orders null below every value and NaN above every number, which is
    exactly the tie rule, so one max over (logged_at, value) picks the row.
    """
    best = history.groupBy(*KEY).agg(F.max(F.struct("logged_at", "value")).alias("_b"))
    return best.select(*KEY, F.col("_b.value").alias("value"), F.col("_b.logged_at").alias("logged_at"))


def _usable_val_loss(clean: DataFrame) -> DataFrame:
    return clean.where((F.col("metric") == "loss") & (F.col("split") == "validation"))


def best_rounds(clean: DataFrame) -> DataFrame:
    """Per series: rounds logged, the round of lowest usable validation loss (earliest on a tie)."""
    rounds = clean.groupBy(*SERIES).agg(F.count_distinct("round").alias("n_rounds"))
    usable = _usable_val_loss(clean).where(F.col("value").isNotNull() & ~F.isnan("value"))
    best = usable.groupBy(*SERIES).agg(F.min(F.struct("value", "round")).alias("_b"))
    j = rounds.join(best, [rounds[c].eqNullSafe(best[c]) for c in SERIES], "left")
    return j.select(*[rounds[c] for c in SERIES], "n_rounds",
                    F.col("_b.round").alias("best_round"), F.col("_b.value").alias("best_val_loss"))


def early_stop(clean: DataFrame, patience: int = 2) -> DataFrame:
    """Where each series would stop with ``patience`` non-improving rounds on validation loss."""
    rounds = clean.select(*SERIES, "round").distinct()
    losses = _usable_val_loss(clean).select(*SERIES, "round", F.col("value").alias("loss"))
    seq = rounds.join(losses, [rounds[c].eqNullSafe(losses[c]) for c in SERIES + ["round"]], "left").select(
        *[rounds[c] for c in SERIES + ["round"]], "loss")
    usable = F.col("loss").isNotNull() & ~F.isnan("loss")
    w_prev = Window.partitionBy(*SERIES).orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(*SERIES).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    prev_min = F.min(F.when(usable, F.col("loss"))).over(w_prev)
    seq = seq.withColumn("improved", usable & (prev_min.isNull() | (F.col("loss") < prev_min)))
    seq = seq.withColumn("_grp", F.sum(F.col("improved").cast("int")).over(w_upto))
    w_grp = Window.partitionBy(*SERIES, "_grp").orderBy("round")
    streak = F.row_number().over(w_grp) - F.when(F.col("_grp") > 0, 1).otherwise(0)
    seq = seq.withColumn("_streak", streak)
    per = seq.groupBy(*SERIES).agg(
        F.min(F.when(F.col("_streak") >= patience, F.col("round"))).alias("_stop"),
        F.max("round").alias("_last"),
        F.collect_list(F.when(F.col("improved"), F.col("round"))).alias("_imp"))
    stop = F.coalesce(F.col("_stop"), F.col("_last"))
    best = F.array_max(F.filter("_imp", lambda r: r <= stop))
    return per.select(*SERIES, stop.cast("int").alias("stop_round"), F.col("_stop").isNotNull().alias("stopped"),
                      best.cast("int").alias("best_round"))


CURVE_COLUMNS = [("train", "loss"), ("train", "accuracy"), ("validation", "loss"),
                 ("validation", "accuracy"), ("validation", "precision"), ("validation", "recall")]


def curves(clean: DataFrame) -> DataFrame:
    """One row per series and round with its train and validation metrics side by side."""
    aggs = []
    for split, metric in CURVE_COLUMNS:
        name = ("train_" if split == "train" else "val_") + metric
        aggs.append(F.first(F.when((F.col("split") == split) & (F.col("metric") == metric), F.col("value")),
                            ignorenulls=True).alias(name))
    return clean.groupBy(*SERIES, "round").agg(*aggs)


def run_summary(history: DataFrame) -> DataFrame:
    """Per run and model: series, restarted series, largest round, first and last log time (raw rows)."""
    per_key = history.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("logged_at").alias("f"),
                                        F.max("logged_at").alias("l"))
    per_series = per_key.groupBy(*SERIES).agg((F.max("n") > 1).alias("restarted"), F.max("round").alias("mr"),
                                              F.min("f").alias("f"), F.max("l").alias("l"))
    return per_series.groupBy("run_id", "model").agg(
        F.count("*").alias("n_series"), F.count_if("restarted").alias("n_restarted"),
        F.max("mr").cast("int").alias("max_round"), F.min("f").alias("first_logged_at"),
        F.max("l").alias("last_logged_at"))
