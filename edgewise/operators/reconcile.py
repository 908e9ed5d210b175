"""Reconcile guesses with what the graph already knows, and with specialist answers.

Every keyed match is an equi-join on (head, tail); Spark's equality never
matches null to null, which is the rule wanted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.text import relation_domain


def known_relations(valid: DataFrame) -> DataFrame:
    """(head, tail, known_relation, n_known): the relation held by most valid records of a pair.

    Ties go to the smallest relation in binary order. A pair's group holds
    one row per distinct relation, so it stays small.
    """
    per = valid.groupBy("head", "tail", "relation").agg(F.count("*").alias("n"))
    return (per.groupBy("head", "tail")
            .agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("relation").alias("r"))).alias("_b"),
                 F.count("*").alias("n_known"))
            .select("head", "tail", F.col("_b.r").alias("known_relation"), "n_known"))


def match_pairs(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join ``right`` (with columns _mh, _mt) to ``left`` on head and tail."""
    cond = (left["head"] == right["_mh"]) & (left["tail"] == right["_mt"])
    return left.join(right, cond, how).drop("_mh", "_mt")


def overlay(baseline: DataFrame, updates: DataFrame, update_col: str = "update") -> DataFrame:
    """Every baseline row with the update of its pair (or null); updates hold one row per pair."""
    u = updates.select(F.col("head").alias("_mh"), F.col("tail").alias("_mt"), F.col(update_col).alias("update"))
    return match_pairs(baseline, u).withColumn("final_relation", F.coalesce("update", "relation"))


def choose_by_flag(overlaid: DataFrame, specialist_domains: DataFrame) -> DataFrame:
    """flag = 1 when the guess's domain is a specialist domain; chosen = update when flagged, even if null."""
    sd = specialist_domains.select(F.col("domain").alias("_sd"), F.lit(1).alias("_f"))
    dom = overlaid.withColumn("_dom", relation_domain("relation"))
    j = dom.join(sd, dom["_dom"] == sd["_sd"], "left")
    flag = F.coalesce(F.col("_f"), F.lit(0)).cast("int")
    return j.select("line_no", "relation", "update", flag.alias("flag"),
                    F.when(flag == 1, F.col("update")).otherwise(F.col("relation")).alias("chosen"))


def changed(overlaid: DataFrame) -> DataFrame:
    """Rows whose guess and update are both non-null and differ."""
    return overlaid.where(F.col("relation") != F.col("update"))


def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the guess of every stored row whose pair has an update; insert nothing."""
    u = updates.select(F.col("head").alias("_mh"), F.col("tail").alias("_mt"), F.col("update").alias("_u"))
    j = match_pairs(stored, u)
    return j.select("line_no", "head", F.when(F.col("_u").isNotNull(), F.col("_u")).otherwise(F.col("relation")).alias("relation"),
                    "tail", F.col("_u").isNotNull().alias("updated"))
