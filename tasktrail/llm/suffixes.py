"""Two-stage suffix sorting of many short texts at once."""

from __future__ import annotations

import numpy as np


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, at which starts a string of `length` bytes stands that also starts elsewhere.

    "Elsewhere" is any other start in any of the texts.  Suffixes smaller than their
    successors are sorted directly, as far as `length` bytes; all others follow from them in
    one scan over the buckets of first bytes.  Neighbours in the sorted order then tell
    which strings repeat.
    """
    counts = np.array([max(len(t) - length + 1, 0) for t in texts], np.int64)
    if not counts.sum():
        return [np.zeros(0, bool) for _ in texts]
    # Bytes count from 1; 0 ends each text and is smaller than all of them.
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    firsts = np.cumsum(sizes) - sizes
    ends = firsts + sizes - 1
    data[ends] = 0

    # Where the run of equal bytes at each position ends, and whether a larger byte follows.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]) + 1, len(data))
    after = change[np.searchsorted(change, np.arange(len(data)), "right")]
    rises = np.append(data, 0)[after] > data
    rises[ends] = True

    # Rank every start that has `length` bytes, and what follows it up to the next rise.
    rising = np.flatnonzero(rises)
    stops = rising[np.searchsorted(rising, np.maximum(firsts + counts - 1, firsts))] + 1
    wanted = np.zeros(len(data) + 1, np.int64)
    np.add.at(wanted, firsts[counts > 0], 1)
    np.add.at(wanted, stops[counts > 0], -1)
    wanted = np.cumsum(wanted[:-1]) > 0

    raw = b"\0".join(texts) + b"\0"
    direct = np.flatnonzero(wanted & rises)
    bound = ends[np.searchsorted(ends, direct)]
    keys = [raw[p:e] for p, e in zip(direct.tolist(), np.minimum(direct + length, bound).tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys

    induced = np.flatnonzero(wanted & ~rises)
    induced = induced[np.argsort(data[induced], kind="stable")]
    rank = np.zeros(len(data) + 1, np.int64)
    order, done = [], 0
    for byte in np.unique(data[wanted]):
        own = induced[slice(*np.searchsorted(data[induced], [byte, byte + 1]))]
        # A run of this byte before a smaller one: shorter runs first, then by what follows.
        own = own[np.lexsort((rank[after[own]], after[own] - own))]
        for part in (own, direct[slice(*np.searchsorted(data[direct], [byte, byte + 1]))]):
            rank[part] = done + np.arange(len(part))
            done += len(part)
            order.append(part)
    order = np.concatenate(order)

    full = np.zeros(len(data), bool)
    for first, count in zip(firsts.tolist(), counts.tolist()):
        full[first:first + count] = True
    order = order[full[order]]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), length)
    repeated = np.zeros(len(data), bool)
    for first in range(0, len(order) - 1, 4096):
        left, right = order[first:first + 4096], order[first + 1:first + 4097]
        left = left[:len(right)]
        same = (windows[left] == windows[right]).all(1)
        repeated[left[same]] = repeated[right[same]] = True
    return [repeated[a:a + n] for a, n in zip(firsts.tolist(), counts.tolist())]
