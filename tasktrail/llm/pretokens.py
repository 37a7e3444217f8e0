"""Splitting whole texts into the pre-tokens of byte-level BPE, many texts at a time.

The split is the one of the public byte-level pattern: contractions, then runs of letters,
of digits and of other signs, each with one space before it, then white space, whose last
character is left to what follows.  It is computed from where the class of character
changes, so the cost per byte is a few array operations and no pattern is matched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

from tasktrail.llm.bytetext import SpanHashes, gather

LETTER, NUMBER, SPACE = 1, 2, 3


@cache
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other (0).

    Asked of the tokenizers library's own pattern engine, so that both agree on the version
    of Unicode.  Planes above the third hold none of the three.
    """
    points = np.delete(np.arange(0x40000, dtype="<u4"), np.s_[0xD800:0xE000])
    every = points.tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        runs = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (first, end) in runs.pre_tokenize_str(every):
            table[points[first:end]] = kind
    return table


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte of UTF-8 text belongs to."""
    table = _classes()
    ascii_classes = np.zeros(256, np.uint8)
    ascii_classes[:128] = table[:128]
    found = ascii_classes[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
        for k in (1, 2, 3):
            more = size > k
            point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
        kind = table[point]
        found[lead] = kind
        for k in (1, 2, 3):
            more = size > k
            found[lead[more] + k] = kind[more]
    return found


def _spans_of(word: bytes, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Starts of the occurrences of `word` that no edge cuts."""
    text, found, at = data.tobytes(), [], 0
    while (at := text.find(word, at)) >= 0:
        if not edges[at + 1:at + len(word)].any():
            found.append(at)
            at += len(word)
        else:
            at += 1
    return np.array(found, np.int64)


def pretoken_starts(data: np.ndarray, offsets: np.ndarray,
                    specials: Sequence[bytes] = ()) -> np.ndarray:
    """Byte positions at which the pre-tokens of all texts start, ascending.

    offsets: where each text starts, and the end.  specials: strings that count as one
    pre-token and part the text around them.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    edge = np.zeros(n + 3, bool)  # a text starts here
    edge[offsets] = True
    marks = []
    for word in specials:
        at = _spans_of(word, data, edge)
        edge[at] = edge[at + len(word)] = True
        marks.append((at, len(word)))
    edge[n:] = True

    kind = _byte_classes(data)
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(start & ~edge[:n])
    last = after[kind[after - 1] == SPACE] - 1  # white space just before something else
    start[last[data[last] == 0x20] + 1] = False
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    start[last] = True

    quote = np.flatnonzero(start & (data == 0x27))
    padded = np.append(data, np.zeros(2, np.uint8)).astype(np.uint16)
    quote = quote[~edge[quote + 1]]
    one = np.isin(padded[quote + 1], np.frombuffer(b"stmd", np.uint8))
    pair = padded[quote + 1] << 8 | padded[quote + 2]
    two = ~edge[quote + 2] & np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])
    for short, length in ((quote[one], 2), (quote[two], 3)):
        start[short + 1] = False
        end = short + length
        start[end[end < n]] = True

    for at, length in marks:
        for k in range(1, length):
            start[at + k] = False
    return np.flatnonzero(start)


class PieceIds:
    """Token ids of pre-tokens, encoding each distinct one once.

    `encode(pieces)` returns (number of ids of each piece, all ids in a row).  What it
    returned is kept up to `limit` distinct pieces; beyond that the store starts anew,
    which costs time and changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1 << 20):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def of(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each pre-token, all ids in a row)."""
        if not len(starts):
            return np.empty(0, np.int64), np.empty(0, np.int32)
        ends = np.append(starts[1:], len(data))
        keys, where, inverse = np.unique(SpanHashes(data).of(starts, ends),
                                         return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            fresh = where[~known]
            text = data.tobytes()
            count, ids = self.encode([text[s:e] for s, e in
                                      zip(starts[fresh].tolist(), ends[fresh].tolist())])
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.append(self.ids, ids.astype(np.int32))
            order = np.argsort(merged := np.append(self.keys, keys[~known]), kind="stable")
            self.keys = merged[order]
            self.first = np.append(self.first, first)[order]
            self.count = np.append(self.count, count)[order]
            at = np.searchsorted(self.keys, keys)
        count = self.count[at][inverse]
        return count, self.ids[gather(self.first[at][inverse], count)]
