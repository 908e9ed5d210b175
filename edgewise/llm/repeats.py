"""A bitmap of the features that may occur more than once in a corpus.

Every feature hash belongs to one cell. A cell's bit is set when at least two
occurrences fell into it, so a feature whose bit is clear is certainly unique;
the bitmap only ever saves work and never decides a match. Its size is bounded
by ``MAX_CELLS`` whatever the corpus: on a larger one more unique features
look repeated and more rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.textblocks import packed, unpacked

SLICE_CELLS = 1 << 20
MIN_CELLS, MAX_CELLS = 1 << 22, 1 << 30


def cells_for(expected: int) -> int:
    """A power of two near the number of features expected, within the bounds."""
    return min(MAX_CELLS, max(MIN_CELLS, 1 << int(max(1, expected) - 1).bit_length()))


def cell_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes & np.uint64(cells - 1)).astype(np.int64)


def is_repeated(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur more than once."""
    cell = cell_of(hashes, len(bitmap) * 8)
    return (bitmap[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def repeated_cells(docs: DataFrame, features: Callable[[pa.RecordBatch], Iterator[np.ndarray]], cells: int) -> np.ndarray:
    """The bitmap over all ``docs``; ``features`` gives the hashes of a batch of rows.

    Each batch sends its distinct cells once (with a mark when it met them
    twice), so a feature that fills a third of the corpus costs one entry a batch.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cell_of(h, cells).astype(np.uint32) for h in features(batch)]
            if not found:
                continue
            cell, times = np.unique(np.concatenate(found), return_counts=True)
            part = cell // SLICE_CELLS
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            rows = [(int(part[a]), packed(cell[a:b] % SLICE_CELLS), packed((times[a:b] > 1).astype(np.uint8)))
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            if rows:
                slices, found_cells, marks = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slices, pa.int32()), pa.array(found_cells, pa.binary()), pa.array(marks, pa.binary())],
                    ["slice", "cells", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cell, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                times = seen.setdefault(part, np.zeros(SLICE_CELLS, np.uint8))
                at = unpacked(cell, np.uint32)
                times[at] = np.minimum(times[at] + 1 + unpacked(twice, np.uint8), 2)
        for part, times in seen.items():
            bits = np.packbits(times > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["slice", "bits"])

    parts = (docs.mapInArrow(count, "slice int, cells binary, twice binary")
             .repartition(F.col("slice")).mapInArrow(merge, "slice int, bits binary"))
    bitmap = np.zeros(cells // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = row["slice"] * SLICE_CELLS // 8
        bitmap[at:at + SLICE_CELLS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes of text in all rows."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
