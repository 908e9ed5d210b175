"""Vectorised views of Arrow text columns: bytes, words and rolling hashes.

Texts are handled as UTF-8 bytes. A rolling hash is a polynomial over the odd
base ``BASE`` modulo 2**64: with prefix sums of ``value[i] * BASE**i``, the hash
of any span is one subtraction and one multiplication, so all windows of a
batch are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2 << 20
ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Of each byte: 0 white space, 1 letters, digits and parts of non-ASCII characters, 2 other signs.
KIND = np.full(256, 2, np.uint8)
KIND[ASCII_SPACE] = 0
KIND[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (the splitmix finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, grown on demand."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for slot, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[slot] = np.cumprod(table, dtype=np.uint64)
    return _powers


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each span [start, end) of the values behind ``sums``."""
    return mixed((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row starts and ends in them; a null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows holding about ``limit`` bytes of text each (a longer text comes alone)."""
    data, offsets = raw_text(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start), data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of equal non-zero ``kind`` inside a row: starts, ends and row numbers."""
    n = len(kind)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    edge = np.ones(n + 1, bool)
    edge[1:n] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    keep = kind[starts] != 0
    starts, ends = starts[keep], ends[keep]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: starts, ends and row numbers."""
    return runs(~ASCII_SPACE[data], offsets)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of a chunk of texts, with their starts, ends and row numbers."""
    starts, ends, rows = runs(KIND[data], offsets)
    return span_hashes(prefix_sums(FOLDED_CODES[data]), starts, ends), starts, ends, rows


def row_bounds(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each row's items start in a list sorted by row, with the end at last."""
    return np.searchsorted(rows, np.arange(n_rows + 1))


def window_hashes(values: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` values that lie in one row, and their first positions."""
    first = np.arange(max(0, len(values) - length + 1))
    first = first[rows[first] == rows[first + length - 1]]
    return span_hashes(prefix_sums(values), first, first + length), first


def packed(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes; equal high bytes lie together and cost nothing."""
    lanes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize)
    return len(values).to_bytes(8, "little") + pa.compress(lanes.T.tobytes(), codec="zstd", asbytes=True)


def unpacked(blob: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(blob[:8], "little"), np.dtype(dtype).itemsize
    if not size:
        return np.zeros(0, dtype)
    lanes = np.frombuffer(pa.decompress(blob[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(lanes.reshape(width, size).T).view(dtype).ravel()


def joined_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int,
                 gap: bool) -> pa.Array:
    """The bytes of each row's spans, one after another; with ``gap``, one space between them."""
    last = np.ones(len(rows), bool)
    last[:-1] = rows[1:] != rows[:-1]
    spaced = ~last if gap else np.zeros(len(rows), bool)
    sizes = ends - starts + spaced
    stops = np.cumsum(sizes)
    source = np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    out = np.append(data, np.uint8(0))[source]
    out[stops[spaced] - 1] = 0x20
    offsets = np.append(0, stops)[row_bounds(rows, n_rows)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n_rows, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
