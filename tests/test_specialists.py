"""Text topics, relation specialists and the jobs that rest on them. Small texts and counts are made up for the tests."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from edgewise.functions.keys import PAIR_HASH_SQL, TEST_BELOW
from edgewise.plans import cascade
from edgewise.plans.common import VALID_CTE, load
from edgewise.session import fresh_path
from oracle import duck


def test_all_rounds_are_counted_at_once(spark):
    pairs = spark.createDataFrame([("*", "d", "a", "b", 0), ("*", "d", "a", "a", 2)], "group string, label string, head string, tail string, chunk int")
    feats = spark.createDataFrame([("a", "x", 2), ("b", "y", 1)], "entity string, token string, tf long")
    got = {(r["side"], r["token"]): (r["n0"], r["n1"], r["n2"], r["n3"]) for r in cascade.counts_by_round(pairs, feats, 3).collect()}
    assert got == {("h", "x"): (None, 2, 2, 4), ("t", "y"): (None, 1, 1, 1), ("t", "x"): (None, None, None, 2)}


def test_domains_are_counted_without_entity_names(spark):
    rows = [(1, "a", "/x/p", "b"), (1, "a", "/x/p", "b"), (2, "a", "/y/q", "b"), (3, "b", "/y/q", "a"), (4, None, "/x/p", "b"), (5, "a", "/x/p", None), (6, "a", "/z/r", "b")]
    base = {name: fresh_path(spark, name) for name in ("kg_assertions", "relation_dict")}
    feed = spark.createDataFrame(rows, "edge_id long, head string, relation string, tail string")
    feed.selectExpr("*", "'s' AS source", "timestamp'2026-01-01' AS asserted_at", "timestamp'2026-01-01' AS received_at").write.parquet(base["kg_assertions"])
    spark.createDataFrame([("/x/p",), ("/y/q",)], "relation string").write.parquet(base["relation_dict"])
    domains = cascade.specialist_set(spark, base, 1)
    exchanges = [line for line in domains._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning(edge_id" in line]
    assert exchanges and not any("head" in line or "tail" in line for line in exchanges)
    assert [r["domain"] for r in domains.collect()] == ["x"]


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    return {r["domain"]: r for r in cascade.train_relation_specialists(spark, sf001).collect()}


def test_specialists_beat_majority(metrics, sf001):
    """Domains with 50 or more test rows, taken together; a domain of 50 rows alone varies by several points."""
    shares = duck(sf001).execute(f"""WITH {VALID_CTE}, t AS (SELECT domain, relation, count(*) AS n FROM valid
        WHERE {PAIR_HASH_SQL.format(h='head', t='tail')} < {TEST_BELOW} GROUP BY ALL) SELECT domain, max(n), sum(n) FROM t GROUP BY domain""").fetchall()
    large = [(metrics[d], top) for d, top, n in shares if d in metrics and n >= 50]
    assert len(metrics) == 22 and large and sum(m["accuracy"] * m["n_test"] for m, _ in large) > sum(top for _, top in large)
    assert all(m["recall"] <= m["accuracy"] for m in metrics.values() if m["n_test"])


def test_confusion_adds_up_to_the_accuracy(spark, sf001, metrics):
    rows = pd.DataFrame([r.asDict() for r in cascade.specialist_confusion(spark, sf001).collect()])
    assert (rows.groupby(["domain", "relation"])["n"].sum() == rows.groupby(["domain", "relation"])["n_true"].first()).all()
    for domain, own in rows.groupby("domain"):
        right = own.loc[own["relation"] == own["predicted_relation"], "n"].sum()
        assert abs(right / own["n"].sum() - metrics[domain]["accuracy"]) < 1e-12
