"""Write a corpus as Huffman-coded token ids, and read it back.

Ids are coded with one canonical Huffman code, built from the counts of all ids and
limited to ``CODE_BITS`` bits, so that a table of that many bits decodes it. The
documents lie in ascending id order. A token file is a Parquet table of blocks that
can be decoded on their own: a block holds the bits of its documents' ids, their
document ids and lengths, and a checkpoint, the bit offset, for every ``SEGMENT``
tokens of a document; all segments of a block are decoded side by side.

Defined cases: a null or empty text holds the end id only; rows that repeat an id
stand next to each other; a null id comes first; no rows give no blocks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgewise.llm.textblocks import packed, text_chunks, unpacked
from edgewise.session import fresh_path

CODE_BITS = 20
SEGMENT = 256
BLOCK_TOKENS = 1 << 20
END_ID = 0
CACHED_PIECES = 1 << 19
RUN_PIECES = 1000
ENCODED_BYTES = 4 << 20
BLOCK = "part int, block int, n_tokens long, doc_ids binary, missing binary, lengths binary, offsets binary, bits binary"


class CachedEncoder:
    """Encodes texts with a tokenizer, remembering the ids of pieces between single spaces.

    A byte-level tokenizer starts a new piece at a space that stands between two other
    characters, so a text's ids are those of its pieces, one after another. A piece that
    begins or ends with white space may join with its neighbour: its text is encoded whole.

    ``known`` numbers the pieces; ``sizes`` says how many of the ids in ``pool`` each one has
    (none for a piece that can't stand alone). Only the first ``CACHED_PIECES`` are kept for good.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        splitter = json.loads(definition).get("pre_tokenizer") or {}
        self.splits = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        self.known: dict[str, int] = {}
        self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        # A byte-level vocabulary writes each byte as one character.
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.width[number] = len(token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, fresh: Iterable[str]) -> None:
        """Encode new pieces: those after a space in long runs, which are then cut apart by their bytes."""
        joining, single, spaced = [], [], []
        for piece in fresh:
            body = piece.removeprefix(" ")
            if not body or body[0].isspace() or body[-1].isspace():
                joining.append(piece)
            else:
                (spaced if piece[0] == " " else single).append(piece)
        alone = self.encode(single)
        runs = self.encode(["".join(spaced[i:i + RUN_PIECES]) for i in range(0, len(spaced), RUN_PIECES)])
        ids = np.concatenate([self.pool[:0], *runs])
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(p.encode()) for p in spaced])) + 1
        self.sizes = np.concatenate([self.sizes, np.zeros(len(joining), np.int64), np.array([len(x) for x in alone], np.int64),
                                     np.diff(ends, prepend=0)])
        self.pool = np.concatenate([self.pool, *alone, ids])
        self.known.update(zip(chain(joining, single, spaced), count(len(self.known))))

    def forget(self) -> None:
        """Drop the pieces learned after the first ``CACHED_PIECES``, which hold the most frequent ones."""
        for piece in list(islice(self.known, CACHED_PIECES, None)):
            del self.known[piece]
        self.sizes = self.sizes[:CACHED_PIECES]
        self.pool = self.pool[:self.sizes.sum()]

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.splits or not len(texts):
            return self.encode(texts.to_pylist())
        self.forget()
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        pieces = [" " + word for word in words.dictionary.to_pylist()]
        counts = split.value_lengths().to_numpy()
        first = np.cumsum(counts) - counts
        place = words.indices.to_numpy().copy()
        place[first] = len(pieces) + np.arange(len(texts))  # no space stands before a text's first piece
        pieces += pc.list_element(split, 0).to_pylist()
        self.learn(dict.fromkeys(piece for piece in pieces if piece not in self.known))

        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[place]
        size = self.sizes[number]
        start = (np.cumsum(self.sizes) - self.sizes)[number]
        found = self.pool[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        out = np.split(found, np.cumsum(np.add.reduceat(size, first))[:-1])
        whole = np.flatnonzero(np.minimum.reduceat(size, first) == 0)
        for at, ids in zip(whole, self.encode(texts.take(pa.array(whole)).to_pylist()), strict=True):
            out[at] = ids
        return out


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachedEncoder:
    """The encoder of this Python process, which keeps its pieces from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
    return CachedEncoder(definition)


def token_ids(docs: DataFrame, definition: str, doc_id: str, text: str) -> DataFrame:
    """One row per document: doc_id, n (ids, with the end id) and its ids as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            for part, _, _ in text_chunks(batch, limit=ENCODED_BYTES):
                ids = [np.append(own, END_ID).astype(kind) for own in encoder.ids(pc.fill_null(part.column("text"), ""))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "n", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, "doc_id long, n long, ids binary")


def raw_ids(n: pa.Array, ids: pa.Array) -> np.ndarray:
    """All ids of a batch in a row, from their two or four bytes each."""
    data, total = b"".join(ids.to_pylist()), int(np.sum(n.to_numpy()))
    return np.frombuffer(data, np.uint16 if len(data) == 2 * total else np.uint32)


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Bits of each id's code: the shortest code for ``counts`` with no id over ``limit`` (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights, packages, levels = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        both = np.concatenate([weights, packages])
        place = np.argsort(both, kind="stable")
        levels.append(place < len(weights))
        both = both[place]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(order) - 2
    for single in reversed(levels):
        chosen = int(single[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: ids in order of (length, id) get rising codes."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.int64(1) << (CODE_BITS - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (CODE_BITS - lengths[order])
    return codes


def segment_sizes(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of segments of each document, and of ids in each segment: all full but a document's last."""
    segments = -(-n // SEGMENT)
    sizes = np.full(int(segments.sum()), SEGMENT)
    sizes[np.cumsum(segments) - 1] = n - (segments - 1) * SEGMENT
    return segments, sizes


def coded(ids: np.ndarray, n: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Of each document with ``n`` ids: its bits, in whole 32-bit words, and the bit offsets of its segments."""
    size, last = lengths[ids], np.cumsum(n)
    ends = np.append(0, np.cumsum(size))
    used = ends[last] - ends[last - n]
    edge = np.append(0, np.cumsum(-(-used // 32)))
    local = ends[:-1] - np.repeat(ends[last - n], n)
    starts = local + np.repeat(edge[:-1] * 32, n)
    # A code starts in one word and may run into the next: the codes of a word are laid over each other.
    shifted = codes[ids].astype(np.uint64) << (64 - (starts & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.diff(starts >> 5, prepend=-1))
    word, laid = starts[first] >> 5, np.bitwise_or.reduceat(shifted, first)
    words = np.zeros(int(edge[-1]) + 1, np.uint64)
    words[word] |= laid >> np.uint64(32)
    words[word + 1] |= laid & np.uint64(0xFFFFFFFF)
    data = words.astype(">u4").tobytes()
    segments, sizes = segment_sizes(n)
    offsets = local[np.cumsum(sizes) - sizes].astype(np.int64)
    place = np.append(0, np.cumsum(segments))
    return ([data[4 * x:4 * y] for x, y in zip(edge[:-1], edge[1:], strict=True)],
            [offsets[x:y].tobytes() for x, y in zip(place[:-1], place[1:], strict=True)])


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """The id that each possible sequence of ``CODE_BITS`` bits starts with."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (CODE_BITS - lengths[order])
    table = np.zeros(1 << CODE_BITS, np.int32)
    table[:spans.sum()] = np.repeat(order, spans)
    return table


def decoded(bits: bytes, offsets: np.ndarray, n: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of a block: its segments are read by table, one id at a time, all together."""
    words = np.frombuffer(bits + bytes(8), ">u4").astype(np.uint64)
    double = words[:-1] << np.uint64(32) | words[1:]
    sizes = segment_sizes(n)[1]
    order = np.argsort(-sizes, kind="stable")
    running = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, SEGMENT + 1))
    at, place = offsets[order], (np.cumsum(sizes) - sizes)[order]
    out = np.zeros(int(n.sum()), np.uint32)
    for step, count in enumerate(running):
        at = at[:count]
        seen = double[at >> 5] >> (64 - CODE_BITS - (at & 31)).astype(np.uint64) & np.uint64((1 << CODE_BITS) - 1)
        ids = table[seen.astype(np.int64)]
        out[place[:count] + step] = ids
        at = at + lengths[ids]
    return out


def write_tokens(docs: DataFrame, definition: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of ``docs`` to ``path``: the table ``blocks`` and the code lengths in ``code``."""
    spark = docs.sparkSession
    token_ids(docs, definition, doc_id, text).write.option("compression", "zstd").parquet(ids_path := fresh_path(spark, "token-ids"))
    ids = spark.read.parquet(ids_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(raw_ids(*batch.columns), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(times)], ["id", "times"])

    # One row for each id of the vocabulary at most.
    counts = ids.select("n", "ids").mapInArrow(count, "id int, times long").groupBy("id").agg(F.sum("times").alias("times")).toPandas()
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"]] = counts["times"]
    lengths = code_lengths(totals)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(packed(lengths),)], "lengths binary").write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((lengths, codes))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                bits, offsets = coded(raw_ids(part.column("n"), part.column("ids")), part.column("n").to_numpy(), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n"), pa.array(offsets, pa.binary()), pa.array(bits, pa.binary())],
                    ["doc_id", "n", "offsets", "bits"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = np.cumsum(batch.column("n").to_numpy())
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_TOKENS, "right")))
                rows = batch.slice(start, stop - start)
                n, bits = rows.column("n").to_numpy(), rows.column("bits").to_pylist()
                sizes = np.array([len(b) for b in bits])
                offsets = (np.frombuffer(b"".join(rows.column("offsets").to_pylist()), np.int64)
                           + np.repeat((np.cumsum(sizes) - sizes) * 8, segment_sizes(n)[0]))
                missing = rows.column("doc_id").is_null().to_numpy(zero_copy_only=False).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "n_tokens": [int(n.sum())],
                    "doc_ids": [packed(rows.column("doc_id").fill_null(0).to_numpy())], "missing": [packed(missing)],
                    "lengths": [packed(n)], "offsets": [packed(offsets)], "bits": [b"".join(bits)]})
                start, block = stop, block + 1

    (ids.mapInArrow(shrink, "doc_id long, n long, offsets binary, bits binary").repartitionByRange("doc_id", "n")
     .sortWithinPartitions("doc_id", "n", "bits").mapInArrow(pack, BLOCK).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids of all documents before it), n_tokens,
    and its ids as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = unpacked(spark.read.parquet(f"{path}/code").first()["lengths"], np.int64)
    shared = spark.sparkContext.broadcast(lengths)
    earlier = Window.unboundedPreceding, -1
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)
    starts = (blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("in_part"))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start")))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                n = unpacked(row["lengths"], np.int64)
                ids = decoded(row["bits"], unpacked(row["offsets"], np.int64), n, shared.value, table)
                ends = np.cumsum(n)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unpacked(row["doc_ids"], np.int64), mask=unpacked(row["missing"], np.uint8).astype(bool)),
                     pa.array(row["start"] + ends - n), pa.array(n),
                     pa.array([data[4 * a:4 * b] for a, b in zip(ends - n, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "missing", "lengths", "offsets", "bits")
            .mapInArrow(unfold, "doc_id long, start long, n_tokens long, ids binary"))
