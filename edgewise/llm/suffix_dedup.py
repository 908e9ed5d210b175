"""Remove every byte string of a fixed length that occurs more than once, by sorting suffixes.

Two equal windows hold the same smallest hash among their short byte runs. The
windows of a text therefore fall into stretches with one smallest run each, and a
stretch travels, with its text, to the bucket of that hash, where all windows that
can be equal to its own arrive too. A bitmap of the hashes that occur in several
stretches keeps the rest at home, so that mostly repeated text is sent.

In a bucket the suffixes are sorted with a difference cover: triples at the
positions not divisible by three are sorted and named, the string of names is
sorted the same way, and the remaining suffixes are merged in. Suffixes whose
first ``length`` bytes are equal stand next to each other, and are compared so.

Defined cases: a null or empty text has no bytes; a text shorter than a window is
kept whole; rows that repeat an id are separate places, so they match each other;
a removal may cut a multi-byte character, hence kept text is binary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.removal import FINDINGS, cut, findings, merged, parts_for, row_key
from edgewise.llm.repeats import cells_for, is_repeated, repeated_cells, text_bytes
from edgewise.llm.textblocks import BYTE_CODES, joined_spans, mixed, packed, prefix_sums, span_hashes, text_chunks, unpacked

WINDOW = 400
SHORT_RUN = 32
SORTED_BYTES = 1 << 20


def ranked(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Each key's place among the distinct keys, from 1, and their number."""
    distinct, place = np.unique(keys, return_inverse=True)
    return place + 1, len(distinct)


def suffix_order(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``values`` (positive integers), in sorted order."""
    n = len(values)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    text = np.zeros(n + 4, np.int64)
    text[:n] = values
    pairs, n_pairs = ranked(text[:-1] * (int(text.max()) + 1) + text[1:])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    names, distinct = ranked(pairs[sampled] * (int(text.max()) + 1) + text[sampled + 2])
    order = np.argsort(names) if distinct == len(names) else suffix_order(names)
    sampled = sampled[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]

    width = len(rank) + 1
    by_one = lambda at: text[at] * width + rank[at + 1]
    by_two = lambda at: pairs[at] * width + rank[at + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest))]
    place = (np.arange(len(rest)) + np.searchsorted(by_one(sampled[sampled % 3 == 1]), by_one(rest))
             + np.searchsorted(by_two(sampled[sampled % 3 == 2]), by_two(rest)))
    merged_order, free = np.empty(n, np.int64), np.ones(n, bool)
    merged_order[place], free[place] = rest, False
    merged_order[free] = sampled
    return merged_order


def smallest_runs(codes: np.ndarray, offsets: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share their smallest short run: its hash, first window, window after the last, and row."""
    none = tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64))
    spare = np.diff(offsets) - length + 1
    if len(codes) < length or (spare <= 0).all():
        return none
    at = np.arange(len(codes) - short + 1)
    hashes = span_hashes(prefix_sums(codes), at, at + short)
    lowest = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    covered, wanted = 1, length - short + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    change = np.ones(len(lowest) + 1, bool)
    change[1:-1] = lowest[1:] != lowest[:-1]
    rows = np.flatnonzero(spare > 0)
    change[offsets[rows]] = change[offsets[rows] + spare[rows]] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = ends <= offsets[row] + spare[row]
    starts, ends, row = starts[inside], ends[inside], row[inside]
    return mixed(hashes[(lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]), starts, ends, row


def equal_prefixes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the stretches [start, end) also occur at another place of ``text``."""
    valid = np.zeros(len(text), bool)
    for a, b in zip(starts, ends, strict=True):
        valid[a:b] = True
    order = suffix_order(text.astype(np.int64) + 1)
    order = order[valid[order]]
    prefix = span_hashes(prefix_sums(BYTE_CODES[text]), order, order + length)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = prefix[1:] == prefix[:-1]
    repeated = np.zeros(len(text), bool)
    repeated[order[same[1:] | same[:-1]]] = True
    return repeated


def stretches(table: pa.Table, length: int) -> Callable[[int], np.ndarray]:
    """A function that gives the bytes of the i-th stretch of a bucket."""
    texts, starts, sources = [], [], []
    for source, (blob, windows) in enumerate(zip(table.column("pieces"), table.column("windows"), strict=True)):
        sizes = unpacked(windows.as_py(), np.int64) + length - 1
        texts.append(np.frombuffer(pa.decompress(blob.as_py(), int(sizes.sum()), codec="zstd"), np.uint8))
        starts.append(np.stack([np.cumsum(sizes) - sizes, np.cumsum(sizes)], 1))
        sources.append(np.full(len(sizes), source))
    starts, sources = np.concatenate(starts), np.concatenate(sources)
    return lambda i: texts[sources[i]][starts[i, 0]:starts[i, 1]]


def repeated_strings(docs: DataFrame, doc_id: str, text: str, length: int, size: int, parts: int) -> DataFrame:
    """Findings (see ``removal``): spans of bytes covered by a window that occurs more than once."""
    short = min(SHORT_RUN, length)
    texts = docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))

    def features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_chunks(batch):
            yield smallest_runs(BYTE_CODES[data], offsets, length, short)[0]

    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts, features, cells_for(size // 8)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data, offsets in text_chunks(batch, limit=4 << 20):
                codes = BYTE_CODES[data]
                hashes, starts, ends, row = smallest_runs(codes, offsets, length, short)
                keep = is_repeated(bitmap.value, hashes)
                hashes, starts, ends, row = hashes[keep], starts[keep], ends[keep], row[keep]
                if not len(hashes):
                    continue
                keys, begin = chunk.column("key").to_numpy()[row], starts - offsets[row]
                whole = span_hashes(prefix_sums(codes), starts, ends + length - 1)
                _, first, place, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                bucket = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
                marked = times[place] > 1
                for b in np.unique(bucket):
                    own = first[bucket[first] == b]
                    done = np.flatnonzero(marked & (bucket == b))
                    pieces = joined_spans(data, starts[own], ends[own] + length - 1, np.arange(len(own)), len(own), gap=False)
                    blob = pa.compress(b"".join(pieces.to_pylist()), codec="zstd", asbytes=True)
                    marks = merged(keys[done], begin[done], (begin + ends - starts)[done] + length - 1)
                    values = [b, blob, packed(hashes[own]), packed(whole[own]), packed((ends - starts)[own]), packed(keys[own]), packed(begin[own]),
                              *(packed(x.astype(np.int64)) for x in marks)]
                    yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if i else pa.int32()) for i, v in enumerate(values)], names)

    def compare(table: pa.Table) -> pa.Table:
        read = lambda name, kind=np.int64: np.concatenate([unpacked(b.as_py(), kind) for b in table.column(name)])
        hashes, whole, windows, keys, begin = read("hashes", np.uint64), read("whole", np.uint64), read("windows"), read("keys"), read("begin")
        sizes = windows + length - 1
        found = [(read("marked_keys"), read("marked_starts"), read("marked_ends"))]

        # Equal stretches stand together; one that came twice is repeated as a whole.
        order = np.lexsort((whole, hashes))
        hashes, whole = hashes[order], whole[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(fresh)
        times = np.diff(np.append(first, len(order)))
        twice = order[np.repeat(times > 1, times)]
        found.append(merged(keys[twice], begin[twice], begin[twice] + sizes[twice]))

        # Only where different stretches share a smallest run can parts of them be equal.
        _, kind, company = np.unique(hashes[first], return_inverse=True, return_counts=True)
        mixed_company = np.flatnonzero(company[kind] > 1)
        one = order[first[mixed_company]]
        text_of = stretches(table, length)
        volume = np.cumsum(sizes[one])
        edge = np.flatnonzero(np.append(np.diff(kind[mixed_company]) != 0, True)) + 1
        start = 0
        while start < len(one):
            wanted = (volume[start - 1] if start else 0) + SORTED_BYTES
            stop = int(edge[min(np.searchsorted(volume[edge - 1], wanted), len(edge) - 1)])
            own = one[start:stop]
            text = np.concatenate([text_of(i) for i in own])
            starts = np.cumsum(sizes[own]) - sizes[own]
            repeated = equal_prefixes(text, starts, starts + windows[own], length)
            turns = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
            run_starts, run_ends = turns[::2], turns[1::2]
            holder = np.searchsorted(starts, run_starts, side="right") - 1
            origin = begin[own[holder]] - starts[holder]
            found.append((keys[own[holder]], run_starts + origin, run_ends + origin + length - 1))
            start = stop
        return findings(*merged(*(np.concatenate(x) for x in zip(*found, strict=True))), parts)

    names = ["bucket", "pieces", "hashes", "whole", "windows", "keys", "begin", "marked_keys", "marked_starts", "marked_ends"]
    schema = "bucket int, " + ", ".join(f"{name} binary" for name in names[1:])
    return texts.mapInArrow(send, schema).groupBy("bucket").applyInArrow(compare, FINDINGS)


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """Each document's kept bytes and its removed spans, in bytes.

    Columns: doc_id, n_bytes, n_removed, kept (binary), removed (array of start, end).
    """
    size = text_bytes(docs, text)
    parts = parts_for(size)

    def keep(data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, np.ndarray, np.ndarray], _: np.ndarray) -> dict[str, pa.Array]:
        n = len(offsets) - 1
        row, first, last = spans
        size = np.diff(offsets)
        first, last = np.minimum(first, size[row]), np.minimum(last, size[row])
        # What is kept of a row lies between the end of one removed span and the start of the next.
        rows = np.concatenate([np.arange(n), row])
        starts = np.concatenate([offsets[:-1], offsets[row] + last])
        ends = np.concatenate([offsets[row] + first, offsets[1:]])
        rows, starts, ends = np.sort(rows), np.sort(starts), np.sort(ends)
        removed = np.zeros(n, np.int64)
        np.add.at(removed, row, last - first)
        intervals = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (first, last)], ["start", "end"])
        edges = np.append(0, np.cumsum(np.bincount(row, minlength=n))).astype(np.int32)
        return {"n_bytes": pa.array(size), "n_removed": pa.array(removed),
                "kept": joined_spans(data, starts, ends, rows, n, gap=False).cast(pa.binary()),
                "removed": pa.ListArray.from_arrays(pa.array(edges), intervals)}

    found = repeated_strings(docs, doc_id, text, length, size, parts)
    return cut(docs, found, parts, doc_id, text, keep,
               "n_bytes long, n_removed long, kept binary, removed array<struct<start: long, end: long>>")
