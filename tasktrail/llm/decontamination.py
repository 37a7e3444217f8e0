"""Finding benchmark passages in documents, small edits included.

A passage of n characters with at most e edits shares at least n + 1 - q - q * e of its
q-grams with the original, all near one diagonal of the alignment.  Shared q-grams are
counted in overlapping bands of diagonals, for every piece of the passage that has the length
asked for.  Pieces that reach the bound are aligned, which decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.llm.bytetext import SpanHashes, add_columns, gather

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[0x09:0x0E] = 0x20


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with A-Z in lower case and each run of ASCII white space as one space."""
    data = _PLAIN[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[keep], np.append(0, np.cumsum(keep))[offsets]


def edits_within(pieces: np.ndarray, regions: np.ndarray, most: int) -> bool:
    """Whether some part of a row of `regions` becomes that row of `pieces` with at most `most` edits.

    Aligns all pairs at once, byte by byte; a cell is reached from above, from the left or diagonally.
    """
    places = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(regions), regions.shape[1] + 1), np.int64)
    for n in range(pieces.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (regions != pieces[:, n, None]), out=new[:, 1:])
        row = np.minimum.accumulate(new - places, axis=1) + places
        alive = row.min(axis=1) <= most
        if not alive.all():
            pieces, regions, row = pieces[alive], regions[alive], row[alive]
    return len(row) > 0


class Passages:
    """The q-grams of a set of passages, to find any piece of limited length of each."""

    def __init__(self, items: list[tuple[str, str]], q: int, share: float, piece: int):
        self.q, self.items, self.bodies = q, [], []
        for name, text in items:
            raw = np.frombuffer(text.strip().encode(), np.uint8)
            body = plain(raw, np.array([0, len(raw)]))[0]
            if min(len(body), piece) >= 2 * q:
                self.items.append(name)
                self.bodies.append(body)
        sizes = np.array([len(b) for b in self.bodies], np.int64)
        self.piece = np.minimum(sizes, piece)
        # No more edits than leave one q-gram for certain.
        self.most = np.minimum((share * self.piece).astype(np.int64), (self.piece - q) // q)
        self.least = self.piece + 1 - q - q * self.most
        self.band = int(self.most.max(initial=0)) + 1
        flat = np.concatenate([*self.bodies, np.empty(0, np.uint8)])
        counts = sizes - q + 1
        at = gather(np.cumsum(sizes) - sizes, counts)
        grams = SpanHashes(flat).of(at, at + q)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.owner = np.repeat(np.arange(len(sizes)), counts)[order]
        self.place = gather(np.zeros(len(sizes), np.int64), counts)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[list[str]]:
        """The names of all passages that each text contains a piece of, in order."""
        found: list[set[str]] = [set() for _ in offsets[1:]]
        data, offsets = plain(data, offsets)
        if len(data) < self.q or not self.bodies:
            return [[] for _ in found]
        places = np.arange(len(data) - self.q + 1)
        grams = SpanHashes(data).of(places, places + self.q)
        at = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        low = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], "right") - low
        for part in self._parts(at, count):
            self._match(at[part], low[part], count[part], data, offsets, found)
        return [sorted(names) for names in found]

    def _parts(self, at: np.ndarray, count: np.ndarray, most: int = 1 << 20):
        """Slices of the q-grams of about `most` pairs of equal ones each, so repeated text stays bounded.

        Neighbouring slices overlap by the length of a piece, so each piece lies whole in one.
        """
        if not len(at):
            return
        reach = int((self.piece + self.most).max())
        pairs = np.append(0, np.cumsum(count))
        first = end = 0
        while end < len(at):
            if end:
                first = int(np.searchsorted(at, at[end] - reach))
            end = max(int(np.searchsorted(pairs, pairs[first] + most, "right")) - 1,
                      int(np.searchsorted(at, at[first] + 2 * reach)))
            yield slice(first, end)

    def _match(self, at: np.ndarray, low: np.ndarray, count: np.ndarray, data: np.ndarray, offsets: np.ndarray,
               found: list[set[str]]) -> None:
        """Add the passages that texts contain near the places `at`; `low` and `count` name the equal q-grams."""
        hit, at = gather(low, count), np.repeat(at, count)
        # Every diagonal lies in two bands, so that any `band` neighbours share one.
        band = (at - self.place[hit]) // self.band
        keys = ((band[:, None] - np.arange(2)) * len(self.bodies) + self.owner[hit][:, None]).ravel()
        order = np.argsort(keys, kind="stable")  # leaves each band in the order of the text
        keys, at, place = keys[order], at[order // 2], self.place[hit[order // 2]]
        # A piece shows as `least` q-grams of one band within the piece's length and its edits.
        own = keys % len(self.bodies)
        last = np.arange(len(keys)) + self.least[own] - 1
        first = np.flatnonzero(last < len(keys))
        last, own = last[first], own[first]
        first = first[(keys[last] == keys[first])
                      & (at[last] - at[first] <= self.piece[own] + self.most[own] - self.q)]
        text = np.searchsorted(offsets, at[first], "right") - 1
        for row, key in sorted(set(zip(text.tolist(), keys[first].tolist()))):
            band, own = divmod(key, len(self.bodies))
            if self.items[own] not in found[row]:
                group = slice(*np.searchsorted(keys, [key, key + 1]))
                inside = (at[group] >= offsets[row]) & (at[group] < offsets[row + 1])
                if self._aligned(own, np.sort(place[group][inside]), band * self.band,
                                 data[offsets[row]:offsets[row + 1]], int(offsets[row])):
                    found[row].add(self.items[own])

    def _aligned(self, own: int, shared: np.ndarray, diagonal: int, text: np.ndarray, offset: int) -> bool:
        """Whether `text` has a piece of passage `own`, given the places of the q-grams shared in a band."""
        body, size, most = self.bodies[own], int(self.piece[own]), int(self.most[own])
        starts = np.arange(len(body) - size + 1)
        counts = np.searchsorted(shared, starts + size - self.q, "right") - np.searchsorted(shared, starts)
        starts = starts[np.argsort(-counts, kind="stable")][:np.count_nonzero(counts >= self.least[own])]
        width = np.arange(size + 2 * self.band + 2 * most)
        # The likeliest piece first, which mostly settles it.
        for some in np.split(starts, range(1, len(starts), 256)):
            at = some[:, None] + (diagonal - offset - most) + width
            regions = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], np.int16(-1))
            if edits_within(body[some[:, None] + np.arange(size)], regions, most):
                return True
        return False


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
                            q: int = 12, share: float = 0.05, piece: int = 120,
                            block_bytes: int = 16 << 20) -> DataFrame:
    """`docs` with `benchmark_items`, the ids of all items whose passages the text contains.

    A passage counts if any piece of `piece` characters of the item, or the whole of a shorter
    one, stands in the text with at most `share` of its characters edited; letter case and
    the amount of white space don't matter.  Characters are counted as UTF-8 bytes.  Items of fewer than 2 * q characters are too
    short to tell a quote from chance and match nothing.  Null and empty texts contain
    nothing, which is an empty array.  The benchmark is read in blocks of about `block_bytes`, so that what a task
    holds stays bounded; each block is one more pass over the texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").alias("body")).where(
        "body is not null").distinct()
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    names = [f"_item_{k}" for k in range(blocks)]
    out = docs
    for k, name in enumerate(names):
        block = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == k).collect()  # about block_bytes
        shared = spark.sparkContext.broadcast(sorted((r.item or "", r.body) for r in block))

        def compute(shared=shared):
            passages = Passages(shared.value, q, share, piece)
            return lambda data, offsets: (pa.array(passages.matches(data, offsets), pa.list_(pa.string())),)

        out = add_columns(out, f"{name} array<string>", compute, text)
    return out.withColumn("benchmark_items", F.array_sort(F.array_distinct(F.concat(*names)))).drop(*names)
