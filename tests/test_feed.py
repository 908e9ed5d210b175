import pytest

from edgewise.plans import feed
from oracle import assert_matches_sql

EXACT = [
    (feed.load_triples, feed.LOAD_TRIPLES_SQL),
    (feed.invalid_triples, feed.INVALID_TRIPLES_SQL),
    (feed.cleanse_triples, feed.CLEANSE_TRIPLES_SQL),
    (feed.feed_late_arrivals, feed.FEED_LATE_ARRIVALS_SQL),
    (feed.feed_duplicate_report, feed.FEED_DUPLICATE_REPORT_SQL),
    (feed.column_fill_counts, feed.COLUMN_FILL_COUNTS_SQL),
    (feed.relation_value_counts, feed.RELATION_VALUE_COUNTS_SQL),
    (feed.domain_relation_stats, feed.DOMAIN_RELATION_STATS_SQL),
    (feed.relations_by_domain, feed.RELATIONS_BY_DOMAIN_SQL),
    (feed.top_tail_entities, feed.TOP_TAIL_ENTITIES_SQL),
    (feed.domain_index, feed.DOMAIN_INDEX_SQL),
    (feed.relation_index, feed.RELATION_INDEX_SQL),
    (feed.specialist_domains, feed.SPECIALIST_DOMAINS_SQL),
    (feed.one_hot_domain_labels, feed.ONE_HOT_DOMAIN_LABELS_SQL),
    (feed.train_test_split, feed.TRAIN_TEST_SPLIT_SQL),
    (feed.entity_text_coverage, feed.ENTITY_TEXT_COVERAGE_SQL),
    (feed.keyword_rule_conflicts, feed.KEYWORD_RULE_CONFLICTS_SQL),
    (feed.entity_graph, feed.ENTITY_GRAPH_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_oracle_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_oracle_odd(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_approx_heads_within_five_percent(spark, sf001):
    from oracle import duck
    got = {r["relation"]: r for r in feed.approx_distinct_heads_per_relation(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute(
        "WITH " + feed.VALID_CTE + " SELECT relation, count(*), count(DISTINCT head) FROM valid GROUP BY relation").fetchall()
    assert len(got) == len(exact)
    for rel, n, heads in exact:
        assert got[rel]["n_records"] == n
        assert abs(got[rel]["approx_heads"] - heads) <= 0.05 * heads


def test_split_ignores_partitioning(spark, sf001):
    a = feed.train_test_split(spark, sf001)
    b = a.repartition(7, "edge_id")
    assert sorted(a.collect()) == sorted(b.collect())
    # rows with equal head and tail share a split
    from pyspark.sql import functions as F
    spans = a.groupBy("head", "tail").agg(F.count_distinct("split").alias("n")).where("n > 1")
    assert spans.count() == 0
