"""Find benchmark items in documents, up to a share of edits, by the q-gram lemma.

An item of m bytes that occurs with at most k edits keeps m + 1 - q * (k + 1) of its
q-grams, and they lie on diagonals (place in the text minus place in the item) no more
than k apart. Shared q-grams are counted in bands of diagonals that overlap by half,
so one band holds them all; regions that reach the bound are aligned within their band.

Text is compared as UTF-8 bytes with A-Z folded and every white space as a space;
edits count bytes. Items under ``EDITED`` bytes, whose share allows no edit, are found as
they are written where they begin and end at the edge of a word. The items are held in blocks of bounded size, one
pass over a text for each block.

Defined cases: a null or empty text or item matches nothing; equal items are each
reported; a very long text is searched whole; no items give no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.llm.textblocks import ASCII_SPACE, FOLDED_CODES, KIND, prefix_sums, raw_text, span_hashes, text_chunks

GRAM = 10
EDIT_SHARE = 0.05
EDITED = 20
BLOCK_BYTES = 4 << 20
FILTER_CELLS = 1 << 22
ALIGNED_CELLS = 1 << 17
EDIT = 1 << 32
MATCHES = "array<struct<item: long, edits: int, start: int, end: int>>"

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ASCII_SPACE] = 0x20
PLAIN[ord("A"):ord("Z") + 1] += 32


class ItemBlock:
    """The q-grams of a block of benchmark items, each with its items and places."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        data, offsets = raw_text(texts)
        self.ids, self.data, self.offsets = ids, PLAIN[data], offsets
        self.size = np.diff(offsets)
        self.edits = (self.size * EDIT_SHARE).astype(np.int64)
        self.bound = np.maximum(1, self.size + 1 - GRAM * (self.edits + 1))
        at = np.arange(max(0, len(data) - GRAM + 1))
        item = np.searchsorted(offsets, at, side="right") - 1
        inside = (at + GRAM <= offsets[item + 1]) & (self.size[item] >= EDITED)
        at, item = at[inside], item[inside]
        sums = prefix_sums(FOLDED_CODES[self.data])
        short = np.flatnonzero((self.size > 0) & (self.size < EDITED))
        whole = span_hashes(sums, offsets[short], offsets[short + 1])
        order = np.argsort(whole, kind="stable")
        self.short, self.whole = short[order], whole[order]
        hashes = span_hashes(sums, at, at + GRAM)
        order = np.argsort(hashes, kind="stable")
        self.item, self.place = item[order], (at - offsets[item])[order]
        self.grams, self.first = np.unique(hashes[order], return_index=True)
        self.first = np.append(self.first, len(order))
        self.known = np.zeros(FILTER_CELLS, bool)
        self.known[(self.grams % np.uint64(FILTER_CELLS)).astype(np.int64)] = True

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the first diagonal of each band that shares enough q-grams with them."""
        at = np.arange(max(0, len(text) - GRAM + 1))
        hashes = span_hashes(prefix_sums(FOLDED_CODES[text]), at, at + GRAM)
        at = np.flatnonzero(self.known[(hashes & np.uint64(FILTER_CELLS - 1)).astype(np.int64)])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        true = self.grams[gram] == hashes[at]
        at, gram = at[true], gram[true]
        times = self.first[gram + 1] - self.first[gram]
        entry = np.repeat(self.first[gram] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item = self.item[entry]
        width = self.edits[item] + 1
        band = (np.repeat(at, times) - self.place[entry]) // width
        shift = np.int64(1 << 33)
        keys, hits = np.unique(np.concatenate([item * 4 * shift + band + shift, item * 4 * shift + band - 1 + shift]), return_counts=True)
        item, band = keys // (4 * shift), keys % (4 * shift) - shift
        keep = hits >= self.bound[item]
        item, band = item[keep], band[keep]
        return item, band * (self.edits[item] + 1)

    def align(self, text: np.ndarray, offsets: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple]:
        """Where candidates hold: row, item, fewest edits, and the stretch of text that they turn into the item.

        A true occurrence covers the middle of its region, so only the row there is searched.
        Candidates advance together, the longest items first, so that those still running lead.
        """
        order = np.argsort(-self.size[item], kind="stable")
        item, diagonal = item[order], diagonal[order]
        middle = np.clip(diagonal + self.size[item] // 2, 0, len(text) - 1)
        row = np.searchsorted(offsets, middle, side="right") - 1
        done = 0
        while done < len(item):
            run = slice(done, done + max(1, ALIGNED_CELLS // int(4 * self.edits[item[done]] + 3)))
            edits, first, last = self._fewest_edits(text, item[run], diagonal[run], offsets[row[run]], offsets[row[run] + 1])
            held = edits <= self.edits[item[run]]
            yield from zip(*(x[held].tolist() for x in (row[run], item[run], edits, first, last)), strict=True)
            done = run.stop

    def _fewest_edits(self, text: np.ndarray, item: np.ndarray, diagonal: np.ndarray, low: np.ndarray,
                      high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Banded alignment of items, sorted by falling size, with text[low:high]: edits, start and end."""
        edits, size = self.edits[item], self.size[item]
        column = np.arange(4 * int(edits[0]) + 3, dtype=np.int64)
        first = diagonal - edits
        begin, low, high = first[:, None] + column, low[:, None], high[:, None]
        beyond = column >= 4 * edits[:, None] + 3
        # A cell holds edits * EDIT + the column where its stretch began; outside the text no stretch exists.
        outside = np.int64(edits[0] + 2) * EDIT * 4
        cost = np.where((begin >= low) & (begin <= high) & ~beyond, column, outside)
        running = len(item) - np.searchsorted(size[::-1], np.arange(1, size[0] + 1))
        for i, n in enumerate(running):
            place, old = begin[:n] + i, cost[:n]
            fits = (place >= low[:n]) & (place < high[:n])
            same = text[np.clip(place, 0, len(text) - 1)] == self.data[self.offsets[item[:n]] + i, None]
            new = np.where(fits, old + np.where(same, 0, EDIT), outside)
            new[:, :-1] = np.minimum(new[:, :-1], old[:, 1:] + EDIT)
            new = np.minimum.accumulate(new - column * EDIT, axis=1) + column * EDIT
            new[(place + 1 < low[:n]) | (place + 1 > high[:n]) | beyond[:n]] = outside
            cost[:n] = new
        best = np.argmin(cost, axis=1)
        least = cost[np.arange(len(item)), best]
        return least // EDIT, first + least % EDIT, first + best + size

    def short_matches(self, text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Where items under ``EDITED`` bytes stand as whole words: row, item, no edits, start and end."""
        letter, edge = KIND[text] == 1, np.ones(len(text) + 1, bool)
        edge[1:-1] = ~(letter[1:] & letter[:-1])
        edge[offsets] = True
        starts, sums = np.flatnonzero(edge[:-1]), prefix_sums(FOLDED_CODES[text])
        row = np.searchsorted(offsets, starts, side="right") - 1
        for size in np.unique(self.size[self.short]):
            fits = starts + size <= offsets[row + 1]
            fits[fits] = edge[starts[fits] + size]
            at, own = starts[fits], row[fits]
            hashes = span_hashes(sums, at, at + size)
            first, last = np.searchsorted(self.whole, hashes, "left"), np.searchsorted(self.whole, hashes, "right")
            for i in np.flatnonzero(last > first):
                for item in self.short[first[i]:last[i]]:
                    yield int(own[i]), int(item), 0, int(at[i]), int(at[i] + size)

    def matches(self, texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for _, data, offsets in text_chunks(pa.record_batch([texts], ["text"])):
            text, best = PLAIN[data], {}
            for row, item, *hit in self.align(text, offsets, *self.candidates(text)):
                place = (row, hit[2] // int(self.size[item]), item)
                best[place] = min(best.get(place, hit), hit)
            rows = sorted((row, int(self.ids[item]), edits, start - int(offsets[row]), end - int(offsets[row]))
                          for row, item, edits, start, end in (*((row, item, *hit) for (row, _, item), hit in best.items()),
                                                               *self.short_matches(text, offsets)))
            counts.append(np.bincount([r[0] for r in rows], minlength=len(offsets) - 1))
            found += [dict(zip(("item", "edits", "start", "end"), r[1:], strict=True)) for r in rows]
        kind = pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        edges = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(found, kind))


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[ItemBlock]:
    """The benchmark in blocks of at most ``BLOCK_BYTES`` (a longer item comes alone)."""
    blocks, ids, texts, size = [], [], [], 0
    for key, item in benchmark.where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).select(item_id, text).toLocalIterator():
        length = len(item.encode())
        if length < EDITED:
            item = item.strip(" \t\n\v\f\r")
        if texts and size + length > BLOCK_BYTES:
            blocks.append(ItemBlock(np.array(ids, np.int64), pa.array(texts, pa.string())))
            ids, texts, size = [], [], 0
        ids.append(-1 if key is None else key)
        texts.append(item)
        size += length
    return [*blocks, ItemBlock(np.array(ids, np.int64), pa.array(texts, pa.string()))] if texts else blocks


def benchmark_matches(text: str | Column, benchmark: DataFrame) -> Column:
    """The benchmark items found in a text: item, edits, and the bytes [start, end) that hold it."""
    def search(block: ItemBlock) -> Column:
        shared = benchmark.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf(MATCHES)
        def find(texts: pa.Array) -> pa.Array:
            return shared.value.matches(texts)

        return find(text)

    found = [search(block) for block in item_blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast(MATCHES)
