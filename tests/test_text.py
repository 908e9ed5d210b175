import pytest
from pyspark.sql import functions as F

from edgewise.plans import text
from oracle import assert_matches_sql, duck

EXACT = [
    (text.load_entity_text, text.LOAD_ENTITY_TEXT_SQL),
    (text.entity_tokens, text.ENTITY_TOKENS_SQL),
    (text.cleanse_entity_text, text.CLEANSE_ENTITY_TEXT_SQL),
    (text.entity_text_conflicts, text.ENTITY_TEXT_CONFLICTS_SQL),
    (text.prepare_short_examples, text.PREPARE_SHORT_EXAMPLES_SQL),
    (text.prepare_long_examples, text.PREPARE_LONG_EXAMPLES_SQL),
    (text.join_short_long_examples, text.JOIN_SHORT_LONG_EXAMPLES_SQL),
    (text.preview_examples, text.PREVIEW_EXAMPLES_SQL),
    (text.domain_example_counts, text.DOMAIN_EXAMPLE_COUNTS_SQL),
    (text.text_vocabulary, text.TEXT_VOCABULARY_SQL),
    (text.encoded_pair_text, text.ENCODED_PAIR_TEXT_SQL),
    (text.padded_token_ids, text.PADDED_TOKEN_IDS_SQL),
    (text.weak_label_pairs, text.WEAK_LABEL_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_oracle_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_oracle_odd(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_tsv_round_trip_is_exact(spark, odd):
    back = text.tsv_round_trip(spark, odd)
    src = duck(odd).execute("SELECT entity, text FROM entity_text_long").fetchall()
    key = lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or "")
    assert sorted(src, key=key) == sorted([(r["entity"], r["text"]) for r in back.collect()], key=key)


def test_length_quantiles_within_one_percent(spark, sf001):
    got = {r["kind"]: r for r in text.text_length_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    for kind, table in [("short", "entity_text_short"), ("long", "entity_text_long")]:
        lengths = sorted(x[0] for x in con.execute(f"SELECT length(text) FROM {table} WHERE text IS NOT NULL").fetchall())
        n = len(lengths)
        assert got[kind]["n_texts"] == n and got[kind]["max_length"] == lengths[-1]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[kind][col]
            lo = sum(1 for x in lengths if x < v) + 1
            hi = sum(1 for x in lengths if x <= v)
            exact_rank = -(-int(q * n * 1000) // 1000)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_tokenizer_cases(spark):
    from edgewise.functions.text import tokenize, pad_left, argmax, path_element
    df = spark.createDataFrame([("O'Neil's sci-fi [Cut], a_b\nC.",), ("?!",), (None,)], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["o'neil's", "sci", "fi", "[cut]", "a_b\nc"], [], None]
    arr = spark.createDataFrame([([7, 8], [1, 2, 3, 4, 5, 6])], "a array<int>, b array<int>")
    r = arr.select(pad_left("a", 4), pad_left("b", 4)).first()
    assert list(r[0]) == [0, 0, 7, 8] and list(r[1]) == [3, 4, 5, 6]
    p = spark.createDataFrame([([0.4, 0.4, 0.2],)], "p array<double>").select(argmax("p")).first()[0]
    assert p == 0
    rel = spark.createDataFrame([("/a/b",), ("a/b",), ("plain",)], "r string").select(path_element("r")).collect()
    assert [x[0] for x in rel] == ["a", "b", None]


def test_encoding_decodes_to_known_tokens(spark, sf0001):
    enc = text.encoded_pair_text(spark, sf0001)
    vocab = text.text_vocabulary(spark, sf0001)
    ids = {r["token_id"]: r["token"] for r in vocab.collect()}
    from edgewise.functions.text import tokenize
    rows = enc.select("ids", tokenize(F.concat("head_text", F.lit(" "), "tail_text")).alias("t")).collect()
    for r in rows:
        known = [t for t in (r["t"] or []) if t in set(ids.values())]
        assert [ids[i] for i in r["ids"]] == known


def test_pairs_meet_their_texts_once(spark, sf0001):
    plan = text.join_short_long_examples(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2


def test_written_examples_keep_a_head_together(spark, sf0001):
    rows = text.prepare_long_examples(spark, sf0001).select(F.input_file_name().alias("file"), "head").collect()
    runs = [r for i, r in enumerate(rows) if i == 0 or r != rows[i - 1]]
    assert len(runs) == len(set(runs)) < len(rows)
