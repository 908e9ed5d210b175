"""Ranked search against a brute-force version over texts made up for the test."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from edgewise.llm import sketch_search
from edgewise.llm.sketch_search import Queries, Search, ranked_search
from edgewise.llm.textblocks import raw_text

DOCS = "doc_id long, text string, item int, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // words
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            scores += [(-score, doc is None, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return out


@pytest.fixture(scope="module")
def made():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcXYZéß09") for _ in range(rng.randint(1, 5))) for _ in range(300)]
    text = lambda n: rng.choice([" ", "_", ", "]).join(rng.choice(vocabulary[:rng.choice([20, 300])]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(150)] + [(200, text(5000)), (201, None), (202, ""), (203, " .,_ "), (None, "only ÉA here")]
    docs += [docs[5], (300, docs[5][1].upper()), (-1, docs[5][1])]  # repeated rows and ties
    items = [(i, text(rng.randint(1, 25))) for i in range(12)] + [(3, text(4)), (None, "here"), (20, None), (21, ""), (22, "unheardofword"), (23, docs[5][1])]
    return docs, items


@pytest.mark.parametrize("query_bytes", [1 << 20, 150])
def test_results_match_brute_force(spark, made, monkeypatch, query_bytes):
    monkeypatch.setattr(sketch_search, "QUERY_BYTES", query_bytes)
    docs, items = made
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(3)
    got = ranked_search(frame, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_force(docs, items, 7)))


def test_empty_tables_give_no_rows(spark, made):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(made, ("doc_id", "item_id"), strict=True))
    assert ranked_search(docs.limit(0), items).count() == ranked_search(docs, items.limit(0)).count() == 0


def test_most_documents_are_not_scored():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 80) % 50_000) for _ in range(3000)]
    queries = Queries.of(pa.table({"item": [0], "text": [texts[7]]}))
    queries.docs, queries.words, queries.weights = 3000, 240_000, np.full(len(queries.vocabulary), 1000)
    found = Search(queries, np.ones(1, np.int64), 5)
    found.add(np.arange(3000), *raw_text(pa.array(texts)))
    assert found.ids[0][0] == 7 and found.scored < 1500
