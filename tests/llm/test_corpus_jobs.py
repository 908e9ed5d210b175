"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from edgewise.llm import token_files
from edgewise.llm.components import connected_components
from edgewise.llm.decontaminate import benchmark_matches
from edgewise.llm.learning import labelled_sample
from edgewise.llm.mixing import mix_sources, plan_mix, word_count
from edgewise.llm.ngram_join import PARITY_WORDS, join_similar, parity_bits
from edgewise.llm.quality import fit_quality, quality_score
from edgewise.llm.substring_dedup import remove_repeated_windows
from edgewise.llm.suffix_dedup import remove_repeated_strings, suffix_order
from edgewise.llm.token_files import (CODE_BITS, CachedEncoder, canonical_codes, code_lengths, coded, decoded, decoding_table, read_tokens,
                                     write_tokens)
from edgewise.llm.toxicity import fit_toxicity, toxicity
from edgewise.llm.url_rules import ALLOW, BLOCK, judge_pages

# "size", "node" and "copies" clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, size string, node int, copies string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, nulls, repeated rows, and one long text that repeats itself."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[4] + " x", texts[5] + "\t\n" + texts[6], "", None, "   ", "one", (texts[7] + " ") * 30]
    texts += [" ".join(w if i != 20 else "zz" for i, w in enumerate(t.split(" "))) for t in texts[:40] if t.count(" ") > 50]
    made = [(i, t, f"s{i % 3}" if i % 5 else None, "x", None, "y") for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[8], "s1", None, 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def key(value):
    return float("inf") if value is None else value


def test_word_windows_match_brute_force(docs, rows, none):
    seen, marks = {}, []
    words = [(r[1] or "").encode().split() for r in rows]
    for i in sorted(range(len(rows)), key=lambda i: key(rows[i][0])):
        for a in range(len(words[i]) - 5):
            place = (key(rows[i][0]), a)
            if seen.setdefault(tuple(words[i][a:a + 6]), place) != place:
                marks += [(i, a + j) for j in range(6)]
    marks = set(marks)
    wanted = sorted((key(r[0]), len(w), b" ".join(x for j, x in enumerate(w) if (i, j) not in marks).decode())
                    for i, (r, w) in enumerate(zip(rows, words, strict=True)))
    got = remove_repeated_windows(docs, length=6).collect()
    assert sorted((key(r.doc_id), r.n_words, r.kept) for r in got) == wanted
    assert remove_repeated_windows(none).count() == 0


def test_byte_strings_match_brute_force(docs, rows, none):
    texts, length = [(r[1] or "").encode() for r in rows], 25
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    wanted = []
    for r, t in zip(rows, texts, strict=True):
        gone = {i + j for i in range(len(t) - length + 1) if times[t[i:i + length]] > 1 for j in range(length)}
        wanted.append((key(r[0]), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    got = remove_repeated_strings(docs, length=length).collect()
    assert sorted((key(r.doc_id), r.n_removed, bytes(r.kept)) for r in got) == sorted(wanted)
    assert remove_repeated_strings(none).count() == 0


def test_spans_are_cut_only_from_their_own_text(spark):
    """Made-up rows without an id, or with one id for two texts."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(12)) for name in "abcd")
    made = [(None, a), (None, b), (None, a), (7, f"{c} {c}"), (7, d), (7, d), (8, "short"), (None, "short"), (None, "short"), (None, None)]
    frame = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    kept = lambda rows: sorted((key(r.doc_id), r.kept.encode() if isinstance(r.kept, str) else bytes(r.kept)) for r in rows)
    wanted = [(7, c), (7, d), (7, d), (8, "short"), (key(None), ""), (key(None), ""), (key(None), a), (key(None), b), (key(None), "short"), (key(None), "short")]
    assert kept(remove_repeated_windows(frame, length=6).collect()) == sorted((i, t.encode()) for i, t in wanted)
    wanted = [(7, " "), (7, ""), (7, ""), (8, "short"), *[(key(None), "")] * 3, (key(None), b), (key(None), "short"), (key(None), "short")]
    assert kept(remove_repeated_strings(frame, length=25).collect()) == sorted((i, t.encode()) for i, t in wanted)


@pytest.mark.parametrize("letters", [1, 2, 30])
def test_suffix_order(letters):
    rng = np.random.default_rng(letters)
    for n in range(60):
        values = rng.integers(1, letters + 1, n)
        assert suffix_order(values).tolist() == sorted(range(n), key=lambda i: values[i:].tolist())


def test_near_copies_match_brute_force(docs, rows, none):
    sets = []
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    wanted = sorted((key(r[0]), len(s), min(key(rows[k][0]) for k in range(len(rows)) if group[k] == group[i]))
                    for i, (r, s) in enumerate(zip(rows, sets, strict=True)))
    got = join_similar(docs, n=3, percent=80).collect()
    assert sorted((key(r.doc_id), r.n_shingles, key(r.component_id)) for r in got) == wanted
    assert join_similar(none).count() == 0


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 1 << 63, 4000).astype(np.uint64))
    for size in (1, 30, 700, 3000):
        left, right = (np.sort(rng.choice(pool, size, replace=False)) for _ in range(2))
        bits = parity_bits(np.append(left, right), np.repeat([0, 2], size), 3)
        assert bits.shape == (3, PARITY_WORDS) and not bits[1].any()
        assert int(np.bitwise_count(bits[0] ^ bits[2]).sum()) <= len(np.setxor1d(left, right))
        assert (parity_bits(left, np.zeros(size, int), 1) == bits[:1]).all()


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.sql("SELECT 900L, 901L"))
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(200)} | {(900, 900), (901, 900)}


def test_mix_comes_near_its_targets(docs, none):
    plan = plan_mix(docs, word_count("text")).select("doc.*", "source_size", "target", F.col("copies").alias("taken"), word_count("text").alias("words")).toPandas()
    taken = plan.iloc[:, -2].astype(int)
    assert len(plan) == docs.count() and taken.max() <= 2
    for _, own in plan.groupby("source", dropna=False):
        assert abs((own.iloc[:, -2] * own["words"]).sum() - own["target"].iloc[0]) <= own["words"].max()
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == taken.sum()
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs).collect()))
    assert mix_sources(none).count() == 0


def test_url_decisions_reach_aliases(spark):
    link = '<link rel="canonical" href="https://bad.example/en/1">'
    pages = spark.createDataFrame([
        (1, "https://bad.example/en/1", ""), (2, "http://mirror.example/1", link), (3, "http://www.mirror.example/1/?a=b", ""),
        (4, "http://alone.example/1", None), (5, None, None), (6, "no address", ""), (7, "HTTPS://WWW.Good.example/en/1#x", ""),
        (8, "http://twin.example/2", link.replace("/1", "/2")), (9, "https://ok.bad.example/en/2", link.replace("/1", "/2"))], "page_id long, url string, html string")
    rules = [(BLOCK, "example", "/en/"), (ALLOW, "ok.bad.example", "/en/")]
    got = {r.page.page_id: (r.host, r.rule, r.verdict) for r in judge_pages(pages, rules).collect()}
    assert {k: v[2] for k, v in got.items()} == {1: BLOCK, 2: BLOCK, 3: BLOCK, 4: ALLOW, 5: ALLOW, 6: ALLOW, 7: BLOCK, 8: ALLOW, 9: ALLOW}
    assert got[7][:2] == ("www.good.example", "example/en/") and got[5][:2] == ("", None)


@pytest.mark.parametrize("url, html", [
    ("http://a.example/1", '<LINK title="a > b" href="https://bad.example/en/1" rel="canonical">'),
    ("http://a.example/1", "<link rel='next' href='/2'><link href=//bad.example/en/1 rel=canonical>"),
    ("http://a.example/1", '<meta content="0; url=https://bad.example/en/1" http-equiv="refresh">'),
    ("http://bad.example/de/1", '<link href="/en/1" rel="canonical"/>'),
    ("http://bad.example/de/1?x=/y", '<link data-href="/de/2" href="../en/./1" rel="alternate canonical">'),
    ("http://bad.example", "<meta http-equiv=refresh content=\"5;URL='en/1'\">")])
def test_links_to_a_blocked_page_are_read(spark, url, html):
    pages = spark.createDataFrame([(1, "https://bad.example/en/1", ""), (2, url, html), (3, "http://b.example/", '<link href="/en/1" rel="canonical">')],
                                  "page_id long, url string, html string")
    got = {r.page.page_id: r.verdict for r in judge_pages(pages, [(BLOCK, "bad.example", "/en/")]).collect()}
    assert got == {1: BLOCK, 2: BLOCK, 3: ALLOW}


def test_codes_round_trip():
    rng = np.random.default_rng(3)
    n = np.array([1, 700, 256, 3])
    ids = np.minimum(rng.geometric(0.01, n.sum()), 900) - 1
    lengths = code_lengths(np.bincount(ids) * 1000 ** (np.arange(ids.max() + 1) % 4))
    assert lengths.max() <= CODE_BITS and (2.0 ** -lengths[lengths > 0]).sum() <= 1
    bits, offsets = coded(ids, n, lengths, canonical_codes(lengths))
    base = np.cumsum([0, *map(len, bits)])[:-1] * 8
    places = np.concatenate([np.frombuffer(o, np.int64) + b for o, b in zip(offsets, base, strict=True)])
    assert (decoded(b"".join(bits), places, n, lengths, decoding_table(lengths)) == ids).all()


def byte_tokenizer() -> str:
    """A byte-level tokenizer with a few merges, made up for the tests."""
    letters = sorted(ByteLevel.alphabet())
    merges = [("a", "b"), ("Ġ", "a"), ("Ġ", "ab"), ("ab", "c"), ("Ċ", "Ċ"), ("Ġ", "Ġ")]
    vocabulary = {token: i for i, token in enumerate(["<end>", *letters, *("".join(m) for m in merges)])}
    tokenizer = Tokenizer(BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def test_token_files_hold_the_ids_of_the_plain_tokenizer(spark, docs, rows, none, tmp_path, monkeypatch):
    plain = Tokenizer.from_str(definition := byte_tokenizer())
    odd = ["  ab  abc ", "ab\n abc\n\n ab", " ", "it's ab's 12ab", "ab \u0085 ab", "日本 ab"]
    encoder = CachedEncoder(definition)
    monkeypatch.setattr(token_files, "CACHED_PIECES", 5)
    for _ in range(3):  # pieces are remembered, and dropped above the limit
        texts = [r[1] or "" for r in rows] + odd
        assert [x.tolist() for x in encoder.ids(pa.array(texts))] == [plain.encode(t).ids for t in texts]

    write_tokens(docs, definition, path := f"{tmp_path}/tokens")
    got = read_tokens(spark, path).orderBy("start").collect()
    wanted = Counter((r[0], tuple([*plain.encode(r[1] or "").ids, 0])) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == wanted
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    write_tokens(none, definition, path := f"{tmp_path}/none")
    assert read_tokens(spark, path).count() == 0


def test_benchmark_items_are_found_with_edits(spark):
    item = "which of these rivers flows through the largest number of invented countries before the sea"
    spoilt = item.replace("largest", "lagest").replace("before", "befores").upper()
    texts = [(1, f"é first {item} and more"), (2, "x " * 500 + spoilt), (3, item[:60]), (4, None), (5, ""), (6, "clean words only " * 20)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", F.explode(benchmark_matches("text", benchmark)).alias("m")).collect()
    assert {(r.doc_id, r.m.item, r.m.edits) for r in found} == {(1, 7, 0), (2, 7, 2)}
    first = next(r.m for r in found if r.doc_id == 1)
    assert texts[0][1].encode()[first.start:first.end] == item.encode()


def test_short_benchmark_items_are_found(spark):
    items = [(1, "Who wrote Emma?"), (2, " 42\n"), (3, "the capital of Peru is Lima"), (4, "art"), (5, " "), (6, "42")]
    texts = [(1, "Q: who wrote\tEMMA? Jane"), (2, "420 and 142, party"), (3, "so the capitl of Peru is Lima."), (4, "é 42"), (5, "who wrote"), (6, "Emma?"), (7, "art")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = docs.select("doc_id", F.explode(benchmark_matches("text", benchmark)).alias("m")).collect()
    assert sorted((r.doc_id, r.m.item, r.m.edits) for r in found) == [(1, 1, 0), (3, 3, 1), (4, 2, 0), (4, 6, 0), (7, 4, 0)]
    assert next((r.m.start, r.m.end) for r in found if r.doc_id == 4) == (3, 5)


def test_classifiers_learn_and_take_odd_texts(spark):
    """Invented texts: insults mark toxic ones, rows of signs mark poor ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    body = [[word() for _ in range(30)] for _ in range(300)]
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [" ".join([*b[:9], "grumblehead", *b[9:]] if t else b) for b, t in zip(body, toxic, strict=True)]
    frame = spark.createDataFrame([(i, t, int(x)) for i, (t, x) in enumerate(zip(texts, toxic, strict=True))], "doc_id long, text string, toxic int")
    sample, labels = labelled_sample(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), "toxic", rows=200)
    assert len(sample) == 200
    odd = spark.createDataFrame([(1, "é abc Grumblehead, abc"), (2, "abc def"), (3, None), (4, "")], "id int, text string")
    got = {r.id: r.t for r in odd.select("id", toxicity("text", fit_toxicity(sample, labels), spark).alias("t")).collect()}
    assert got[1].score > 0.8 > 0.3 > max(got[i].score for i in (2, 3, 4)) and [(s.start, s.end) for s in got[1].spans] == [(6, 17)]
    poor = pa.array([t.replace(" ", " ### ") if x else t for t, x in zip(texts, toxic, strict=True)])
    model = fit_quality(poor, 1 - np.array(toxic, int))
    scores = {r.id: r.s for r in odd.select("id", quality_score("text", model, spark).alias("s")).collect()}
    assert scores[2] > 0.7 and 0 <= scores[3] == scores[4] <= 1 and model.scores(pa.array(["abc ### def ### abc ###"]))[0] < 0.3
    assert fit_quality(poor[:0], np.zeros(0, int)).scores(pa.array(["a"]))[0] == 0.5
    assert hashlib.sha256(model.scores(poor).tobytes()).digest() == hashlib.sha256(model.scores(poor).tobytes()).digest()
