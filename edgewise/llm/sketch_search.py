"""Exact ranked search that passes over most documents by their sketches.

A term's impact in a document depends on how often it stands there and on the document's
length. All impacts of a document fold into a sketch of ``WIDTH`` coordinates: a term's
hash names its coordinate, which keeps the greatest impact that fell there. A query looks
up its terms in the sketches of many documents at once; their weighted sum can't be less
than a document's score. Documents are then scored exactly by descending bound, until the
bound falls below the ``k``-th best score found.

Documents stay where they are read: each task returns at most ``k`` results a query. A
first search in a sample of the documents gives every query a score that its last result
must reach, so tasks need not find out for themselves. That only saves work; all documents
are searched. Queries come in blocks of about ``QUERY_BYTES`` of text, each with its own pass.

Terms are runs of ASCII letters and digits and of other characters beyond ASCII, with A-Z
folded. The weight of a term is floor(1000 ln((2N + 2) / (2 df + 1))) for the N documents
that have terms; its impact is 10^9 tf div (1000 tf + 8 m), where m is 10 + 90 n N div L for a
document of n terms among L in all. A score sums weight times impact, in whole numbers.

Defined cases: a null text has no terms and is never found; rows that share an item id are one
item with all their terms; an item without terms, or with terms that no document has, gives no
rows; rows that repeat a document id are separate results; ties go to the smaller id, a null id
last; no documents or no items give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.llm.removal import NULL_KEY, doc_key
from edgewise.llm.repeats import text_bytes
from edgewise.llm.textblocks import FOLDED_CODES, KIND, prefix_sums, raw_text, row_bounds, runs, span_hashes, text_chunks

WIDTH = 1024
QUERY_BYTES = 1 << 20
SAMPLED = 1 / 64
FOUND = "item int, doc_id long, score long"


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each row in order, their rows and frequencies, and the number of terms of each row."""
    starts, ends, rows = runs(KIND[data] == 1, offsets)
    terms = span_hashes(prefix_sums(FOLDED_CODES[data]), starts, ends)
    order = np.lexsort((terms, rows))
    terms, lengths = terms[order], np.diff(row_bounds(rows, len(offsets) - 1))
    first = np.flatnonzero((np.diff(terms, prepend=terms[:1]) != 0) | (np.diff(rows, prepend=-1) != 0))
    return terms[first], rows[first], np.diff(np.append(first, len(terms))), lengths


@dataclass
class Queries:
    """A block of items: the terms of each as places in a sorted vocabulary, and what the corpus says of them."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray
    docs: int = 0
    words: int = 0

    @staticmethod
    def of(items: pa.Table) -> Queries:
        ids, own = items.column("item").to_pylist(), {}
        terms, rows, _, _ = term_counts(*raw_text(items.column("text").combine_chunks()))
        for term, row in zip(terms.tolist(), rows.tolist(), strict=True):
            own.setdefault(ids[row], set()).add(term)
        vocabulary = np.unique(terms)
        return Queries(list(own), vocabulary, [np.searchsorted(vocabulary, np.array(sorted(t), np.uint64)) for t in own.values()],
                       np.zeros(len(vocabulary), np.int64))

    def places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where terms stand in the vocabulary, and which of them do."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        return at, self.vocabulary[at] == terms

    def lookup(self) -> np.ndarray:
        """For each coordinate and query, the weights of the query's terms that fall there."""
        table = np.zeros((WIDTH, len(self.ids)))
        for query, own in enumerate(self.terms):
            np.add.at(table[:, query], (self.vocabulary[own] % WIDTH).astype(np.int64), self.weights[own])
        return table


def count_terms(docs: DataFrame, queries: Queries) -> None:
    """Weigh the terms of ``queries`` by the number of documents that have them."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        times = np.zeros(len(block.vocabulary) + 2, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch):
                terms, _, _, lengths = term_counts(data, offsets)
                at, known = block.places(terms)
                times[:-2] += np.bincount(at[known], minlength=len(block.vocabulary))
                times[-2:] += np.count_nonzero(lengths), lengths.sum()
        held = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(times[held])], ["term", "n"])

    total = np.zeros(len(queries.vocabulary) + 2, np.int64)
    for row in docs.select("text").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    queries.docs, queries.words = map(int, total[-2:])
    queries.weights = np.array([floor(1000 * log((2 * queries.docs + 2) / (2 * df + 1))) for df in total[:-2].tolist()], np.int64)


class Search:
    """The best documents that one task has found for each query."""

    def __init__(self, queries: Queries, least: np.ndarray, k: int):
        self.queries, self.lookup, self.least, self.k = queries, queries.lookup(), least.copy(), k
        self.ids = [np.zeros(0, np.int64) for _ in queries.ids]
        self.scores = [np.zeros(0, np.int64) for _ in queries.ids]
        self.weight = np.zeros(len(queries.vocabulary), np.int64)
        self.scored = 0

    def add(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        terms, rows, times, lengths = term_counts(data, offsets)
        spread = 10 + 90 * lengths * self.queries.docs // max(1, self.queries.words)
        impacts = 10 ** 9 * times // (1000 * times + 8 * spread[rows])
        sketches = np.zeros(len(ids) * WIDTH)
        np.maximum.at(sketches, rows * WIDTH + (terms % WIDTH).astype(np.int64), impacts.astype(float))
        bounds = sketches.reshape(-1, WIDTH) @ self.lookup
        at, known = self.queries.places(terms)
        at, impacts, cuts = at[known], impacts[known], row_bounds(rows[known], len(ids) + 1)
        for query in np.flatnonzero(bounds.max(0, initial=0) >= self.least):
            own = self.queries.terms[query]
            self.weight[own] = self.queries.weights[own]
            bound = bounds[:, query]
            order = np.flatnonzero(bound >= self.least[query])
            order, done, step = order[np.argsort(-bound[order], kind="stable")], 0, 2 * self.k
            while done < len(order) and bound[order[done]] >= self.least[query]:
                some = order[done:done + step]
                times = cuts[some + 1] - cuts[some]
                ends = np.cumsum(times)
                entry = np.repeat(cuts[some] - (ends - times), times) + np.arange(times.sum())
                sums = np.append(0, np.cumsum(self.weight[at[entry]] * impacts[entry]))
                self._keep(query, ids[some], sums[ends] - sums[ends - times])
                done, step, self.scored = done + step, 2 * step, self.scored + len(some)
            self.weight[own] = 0

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[query]
        ids, scores = np.append(self.ids[query], ids[good]), np.append(self.scores[query], scores[good])
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids[query], self.scores[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[query] = max(self.least[query], scores[best[-1]])

    def results(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.ids)), [len(i) for i in self.ids]).astype(np.int32)
        columns = [query, *(np.concatenate([np.zeros(0, np.int64), *c]) for c in (self.ids, self.scores))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])


def best_documents(docs: DataFrame, queries: Queries, least: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best of ``docs`` for each query among those that score ``least`` or more: item, doc_id, score, rank."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, k)
        for batch in batches:
            for chunk, data, offsets in text_chunks(batch):
                found.add(chunk.column("doc_id").to_numpy(), data, offsets)
        yield found.results()

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return docs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank, doc_id, score."""
    spark = docs.sparkSession
    docs = docs.select(doc_key(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where(F.col("text").isNotNull()).distinct()
    blocks = max(1, -(-text_bytes(items, "text") // QUERY_BYTES))
    answers = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        queries = Queries.of(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow())
        if not queries.ids:
            continue
        count_terms(docs, queries)
        least = np.ones(len(queries.ids), np.int64)
        for row in best_documents(docs.sample(SAMPLED, seed=1), queries, least, k).where(F.col("rank") == k).collect():
            least[row["item"]] = row["score"]
        names = spark.createDataFrame(list(enumerate(queries.ids)), "item int, item_id long")
        answers = answers.unionByName(best_documents(docs, queries, least, k).join(F.broadcast(names), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(NULL_KEY)).alias("doc_id"), "score"))
    return answers
