"""Remove repeated token windows, found by their Rabin-Karp hashes.

Every window of ``length`` words has a rolling 64-bit hash. The first occurrence
of a window in the corpus (smallest id, then earliest start) stays; each later one
is marked, and marked windows merge into maximal removal intervals.

Before windows are sent anywhere, a bitmap of shorter word runs tells which may
occur twice: a window is sent only if all its short runs may. Each batch sends a
window once, with its earliest place, and marks the others itself, so a window
that fills a third of the corpus costs one entry a batch.

Defined cases: a null or empty text has no words; a text shorter than a window
is kept whole; rows that repeat in id and text are one document delivered again: a
place marked in one is marked in all; rows that repeat an id with another text are
separate documents, and so are all rows with a null id, which come last; no rows give
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.removal import FINDINGS, cut, doc_key, findings, parts_for, row_key
from edgewise.llm.repeats import cells_for, is_repeated, repeated_cells, text_bytes
from edgewise.llm.textblocks import (BYTE_CODES, joined_spans, packed, prefix_sums, row_bounds, span_hashes, text_chunks,
                                     unpacked, window_hashes, words)

WINDOW = 20
SHORT_RUN = 8
BYTES_PER_WORD = 8


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word as it is written, and its row."""
    starts, ends, rows = words(data, offsets)
    return span_hashes(prefix_sums(BYTE_CODES[data]), starts, ends), rows


def repeated_windows(docs: DataFrame, doc_id: str, text: str, length: int, size: int, parts: int) -> DataFrame:
    """Findings (see ``removal``): every window, in words, that also starts earlier."""
    short = min(SHORT_RUN, length)
    texts = docs.select(doc_key(doc_id).alias("id"), row_key(doc_id, text).alias("key"), F.col(text).alias("text"))

    def short_runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_chunks(batch):
            yield window_hashes(*word_hashes(data, offsets), short)[0]

    bitmap = docs.sparkSession.sparkContext.broadcast(
        repeated_cells(texts, short_runs, cells_for(size // BYTES_PER_WORD)))

    def candidates(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, row and start of the windows whose short runs may all be repeated."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        done = 0
        for chunk, data, offsets in text_chunks(batch):
            values, rows = word_hashes(data, offsets)
            hashes, first = window_hashes(values, rows, length)
            runs, at = window_hashes(values, rows, short)
            single = np.zeros(len(values) + 1, np.int64)
            single[at + 1] = ~is_repeated(bitmap.value, runs)
            single = np.cumsum(single)
            keep = single[first + length - short + 1] == single[first]
            hashes, first = hashes[keep], first[keep]
            own = rows[first]
            found.append((hashes, own + done, first - row_bounds(rows, len(offsets) - 1)[own]))
            done += chunk.num_rows
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def later(hashes: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order by hash and place, and which entries in it are not the first place of their hash."""
        order = np.lexsort((starts, keys, ids, hashes))
        hashes, keys, starts = hashes[order], keys[order], starts[order]
        same = np.zeros(len(order), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        group = np.flatnonzero(~same)[np.cumsum(~same) - 1]
        return order, (keys != keys[group]) | (starts != starts[group])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, row, starts = candidates(batch)
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            order, repeat = later(hashes, ids[row], keys[row], starts)
            hashes, row, starts = hashes[order], row[order], starts[order]
            bucket = ((hashes >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
            by_bucket = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[by_bucket], prepend=-1, append=-1)) if len(bucket) else []
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                at = by_bucket[a:b]
                one, rest = at[~repeat[at]], at[repeat[at]]
                one = one[np.append(True, hashes[one][1:] != hashes[one][:-1])]
                held, place = np.unique(np.concatenate([row[one], row[rest]]), return_inverse=True)
                rows.append((int(bucket[at[0]]), packed(np.diff(hashes[one], prepend=np.uint64(0))), packed(ids[held]), packed(keys[held]),
                             packed(place.astype(np.uint32)), packed(np.concatenate([starts[one], starts[rest]]).astype(np.uint32))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int32() if i == 0 else pa.binary()) for i, x in enumerate(zip(*rows, strict=True))],
                    ["bucket", "hashes", "ids", "keys", "rows", "starts"])

    def mark(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [unpacked(b.as_py(), kind) for b in table.column(name)]
        hashes = [np.cumsum(h, dtype=np.uint64) for h in read("hashes", np.uint64)]
        rows, starts = read("rows", np.uint32), read("starts", np.uint32)
        keys = [k[r] for k, r in zip(read("keys", np.int64), rows, strict=True)]
        ids = [i[r[:len(h)]] for i, r, h in zip(read("ids", np.int64), rows, hashes, strict=True)]
        # Behind the windows to compare, each batch lists those it has marked itself.
        sent = lambda values: np.concatenate([v[:len(h)] for v, h in zip(values, hashes, strict=True)])
        marked = lambda values: np.concatenate([v[len(h):] for v, h in zip(values, hashes, strict=True)])
        order, repeat = later(np.concatenate(hashes), np.concatenate(ids), sent(keys), sent(starts))
        at = order[repeat]
        keys = np.concatenate([sent(keys)[at], marked(keys)])
        starts = np.concatenate([sent(starts)[at], marked(starts)]).astype(np.int64)
        return findings(keys, starts, starts + length, parts)

    columns = "bucket int, hashes binary, ids binary, keys binary, rows binary, starts binary"
    return texts.mapInArrow(send, columns).groupBy("bucket").applyInArrow(mark, FINDINGS)


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = WINDOW) -> DataFrame:
    """Each document's kept words, joined by one space, and its removal intervals in words.

    Columns: doc_id, n_words, n_removed, kept (text), removed (array of start, end).
    """
    size = text_bytes(docs, text)
    parts = parts_for(size)

    def keep(data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, np.ndarray, np.ndarray], copy: np.ndarray) -> dict[str, pa.Array]:
        n = len(offsets) - 1
        starts, ends, rows = words(data, offsets)
        bounds = row_bounds(rows, n)
        # All windows of a further copy start earlier, in the first one.
        copies = np.flatnonzero(copy & (np.diff(bounds) >= length))
        own = ~np.isin(spans[0], copies)
        row, first, last = (np.append(x[own], y) for x, y in zip(spans, (copies, 0 * copies, np.diff(bounds)[copies]), strict=True))
        order = np.argsort(row, kind="stable")
        row, first, last = row[order], first[order], last[order]
        size = np.diff(bounds)[row]
        first, last = np.minimum(first, size), np.minimum(last, size)
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, bounds[row] + first, 1)
        np.add.at(cover, bounds[row] + last, -1)
        kept = np.cumsum(cover)[:-1] == 0
        intervals = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (first, last)], ["start", "end"])
        edges = np.append(0, np.cumsum(np.bincount(row, minlength=n))).astype(np.int32)
        return {"n_words": pa.array(np.diff(bounds)), "n_removed": pa.array(np.bincount(rows[~kept], minlength=n)),
                "kept": joined_spans(data, starts[kept], ends[kept], rows[kept], n, gap=True).cast(pa.large_string()).cast(pa.string()),
                "removed": pa.ListArray.from_arrays(pa.array(edges), intervals)}

    found = repeated_windows(docs, doc_id, text, length, size, parts)
    return cut(docs, found, parts, doc_id, text, keep,
               "n_words long, n_removed long, kept string, removed array<struct<start: long, end: long>>")
