"""Cut spans out of documents, given as packed rows that any number of tasks found.

Documents are dealt into parts by ``row_key``, a hash of id and text, so that a span is
cut only from the text it was found in, also where ids are null or repeated. A finding is a row (part, keys, starts, ends) of packed arrays, one
entry for each span. Both sides of a part meet in one task; a part holds about
``PART_BYTES`` of text, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.textblocks import packed, text_chunks, unpacked

PART_BYTES = 12 << 20
NULL_KEY = (1 << 63) - 1
FINDINGS = "part int, keys binary, starts binary, ends binary"


def parts_for(text_bytes: int) -> int:
    """How many parts to deal a corpus into: a prime, so that regular ids spread evenly."""
    parts = max(2, -(-text_bytes // PART_BYTES))
    while any(parts % d == 0 for d in range(2, int(parts ** 0.5) + 1)):
        parts += 1
    return parts


def doc_key(doc_id: str) -> Column:
    """The id as a document's place in the order of the corpus; a null id comes last."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_KEY))


def row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart that differ in id or text."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text))


def findings(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: int) -> pa.Table:
    """Spans as packed rows, one for each part that they touch."""
    part = keys % parts
    order = np.lexsort((starts, keys, part))
    keys, starts, ends, part = keys[order], starts[order], ends[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(0, np.int64)
    pieces = list(zip(cuts[:-1], cuts[1:], strict=True))
    blobs = lambda values, kind: pa.array([packed(values[a:b].astype(kind)) for a, b in pieces], pa.binary())
    return pa.table({"part": pa.array([int(part[a]) for a, _ in pieces], pa.int32()), "keys": blobs(keys, np.int64),
                     "starts": blobs(starts, np.uint32), "ends": blobs(ends, np.uint32)})


def merged(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans of each key: those that overlap or touch become one."""
    if not len(keys):
        return keys, starts, ends
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    _, group = np.unique(keys, return_inverse=True)
    shift = group * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (starts + shift)[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], starts[first], (reach - shift)[last]


def cut(docs: DataFrame, found: DataFrame, parts: int, doc_id: str, text: str,
        keep: Callable[[np.ndarray, np.ndarray, tuple, np.ndarray], dict[str, pa.Array]], schema: str) -> DataFrame:
    """Apply findings to the texts.

    ``keep`` gets the bytes and row offsets of a run of texts with the merged spans of
    each row (row number, start, end), and whether each row is a further copy of a row
    without an id; it gives the columns that follow the id.
    """
    def apply(texts: pa.Table, spans: pa.Table) -> pa.Table:
        columns = [np.concatenate([np.zeros(0, kind), *(unpacked(b.as_py(), kind) for b in spans.column(name))])
                   for name, kind in (("keys", np.int64), ("starts", np.uint32), ("ends", np.uint32))]
        keys, starts, ends = merged(*columns)
        nameless = np.flatnonzero(texts.column("doc_id").is_null().to_numpy())
        copy = np.zeros(texts.num_rows, bool)
        copy[nameless] = True
        copy[nameless[np.unique(texts.column("key").to_numpy()[nameless], return_index=True)[1]]] = False
        out, done = [], 0
        for batch in texts.combine_chunks().to_batches():
            for chunk, data, offsets in text_chunks(batch):
                own = chunk.column("key").to_numpy()
                first, last = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                rows = np.repeat(np.arange(len(own)), last - first)
                at = np.arange(len(rows)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[rows]
                out.append(pa.table({"doc_id": chunk.column("doc_id"), **keep(data, offsets, (rows, starts[at], ends[at]), copy[done:done + len(own)])}))
                done += len(own)
        return pa.concat_tables(out)

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_key(doc_id, text).alias("key"), F.col(text).alias("text"),
                        F.pmod(row_key(doc_id, text), F.lit(parts)).cast("int").alias("part"))
    return texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(apply, f"doc_id long, {schema}")
