"""Byte-level BPE encoding and decoding of whole texts, from a public tokenizer file.

Each distinct pre-token is merged with a segment tree over the ranks of its adjacent
pairs: the root names the leftmost pair of lowest rank, merging it changes at most three
leaves, and each change climbs to the root in logarithmic time.  Pre-tokens of similar
length are merged side by side, one array operation for all of them.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tasktrail.llm.bytetext import add_columns, gather
from tasktrail.llm.pretokens import PieceIds, pretoken_starts

_NONE = np.iinfo(np.int64).max


def _byte_names() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Vocabulary and merges of a byte-level BPE tokenizer file (`tokenizer.json`)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = _byte_names()
        raw = lambda token: bytes(names[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.specials = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: raw(t) for t, i in vocab.items() if t.encode() not in self.specials}
        self.tokens |= {i: t for t, i in self.specials.items()}
        ids = {t: i for i, t in self.tokens.items()}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        order = np.argsort(pairs := left << 32 | right, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair, or a value above all ranks."""
        pairs = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each piece, all ids in a row)."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts, firsts = np.ones(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        special = np.array([p in self.specials for p in pieces], bool)
        flat, total = [], 0
        widths = np.where(special, 0, 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64))
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width)
            step = max(1, (1 << 18) // max(width, 1))
            for first in range(0, len(group), step):
                rows = group[first:first + step]
                own = [pieces[k] for k in rows.tolist()]
                if width:
                    symbols, kept = self._merge(own, width)
                    counts[rows], ids = kept.sum(1), symbols[kept]
                else:
                    ids = np.array([self.specials[p] for p in own], np.int64)
                firsts[rows] = total + np.cumsum(counts[rows]) - counts[rows]
                total += len(ids)
                flat.append(ids)
        return counts, np.concatenate(flat)[gather(firsts, counts)] if flat else np.empty(0, np.int64)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of each piece after all merges, and which of them are left."""
        n = len(pieces)
        size = np.array([len(p) for p in pieces])
        column = np.arange(width)
        there = column < size[:, None]
        symbols = np.full((n, width), -1, np.int64)
        symbols[there] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # Neighbours, with one more column for "no neighbour".
        after = np.tile(np.minimum(column + 1, width), (n, 1))
        before = np.tile(np.append(column - 1, width - 1), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NONE, np.int64)
        rank = self._rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(n, -1)
        tree[:, width:-1] = np.where(rank == _NONE, _NONE, rank * width + column[:-1])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, keys: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = keys
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best % width
            gone = after[rows, at]
            new = self.merged[best // width]
            symbols[rows, at], symbols[rows, gone] = new, -1
            following, previous = after[rows, gone], before[rows, at]
            after[rows, at] = following
            before[rows, following] = at
            put(rows, gone, np.full(len(rows), _NONE))
            for left, right, has in ((at, following, following < width), (previous, at, previous < width)):
                if has.any():
                    r, x, y = rows[has], left[has], right[has]
                    rank = self._rank(symbols[r, x], symbols[r, y])
                    put(r, x, np.where(rank == _NONE, _NONE, rank * width + x))
                if not has.all() and left is at:
                    put(rows[~has], at[~has], np.full((~has).sum(), _NONE))
            rows = rows[tree[rows, 1] != _NONE]
        return symbols, symbols >= 0


@cache
def piece_ids(tokenizer: str) -> tuple[PieceIds, tuple[bytes, ...]]:
    """The encoder of a tokenizer file and its special strings, kept between a worker's tasks."""
    bpe = ByteBpe(tokenizer)
    return PieceIds(bpe.encode), tuple(bpe.specials)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """`docs` with `tokens`, the ids of each whole text, and `n_tokens`, their number.

    tokens holds the ids packed as little-endian unsigned 32-bit integers.  tokenizer: path
    of a byte-level tokenizer file that every executor can read.  A null or empty text has
    no tokens; repeated rows stay; an input column of either name is replaced.
    """
    def compute():
        pieces, specials = piece_ids(tokenizer)

        def work(data, offsets):
            starts = pretoken_starts(data, offsets, specials)
            counts, ids = pieces.of(data, starts)
            before = np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]
            return packed(ids.astype("<u4"), before), pa.array(np.diff(before))
        return work

    return add_columns(docs, "tokens binary, n_tokens bigint", compute, text)


def packed(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Binary or string values, each the bytes of `values` between two bounds."""
    large = pa.large_string() if kind == pa.string() else pa.large_binary()
    ends = np.ascontiguousarray(bounds, np.int64) * values.itemsize
    whole = pa.Array.from_buffers(large, len(bounds) - 1,
                                  [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])
    return whole.cast(kind or pa.binary())


def decode_tokens(encoded: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """`encoded` with `decoded`, the text that each row's packed ids stand for.

    Null or empty ids give an empty text.  Bytes that are not UTF-8, which only edited ids
    can give, read as the replacement character.
    """
    def compute():
        bpe = ByteBpe(tokenizer)
        most = max(bpe.tokens) + 1
        words = [bpe.tokens.get(i, b"") for i in range(most)]
        sizes = np.array([len(w) for w in words])
        firsts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)

        def work(data, offsets):
            ids = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            text = flat[gather(firsts[ids], sizes[ids])]
            bounds = np.append(0, np.cumsum(sizes[ids]))[offsets // 4]
            try:
                decoded = packed(text, bounds, pa.string())
                decoded.validate(full=True)
            except pa.ArrowInvalid:
                raw = text.tobytes()
                decoded = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in
                                    zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())
            return (decoded,)
        return work

    return add_columns(encoded, "decoded string", compute, tokens)
