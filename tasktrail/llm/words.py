"""Words of whole texts as numbers: where they stand, and hashes of runs of them."""

from __future__ import annotations

import numpy as np

from tasktrail.llm.bytetext import SpanHashes, _power_tables, mix

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words, which are the longest runs of bytes that `breaks` leaves.

    A word never crosses from one text into the next.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = np.append(~breaks[data], False)
    before = np.append(False, word[:-1])
    starts = np.flatnonzero(word & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~word))
    return starts, ends


class RunHashes(SpanHashes):
    """64-bit hashes of runs of words, given the words' own hashes."""

    def __init__(self, words: np.ndarray):
        self.powers, self.inverses = _power_tables(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum((mix(words) | np.uint64(1)) * self.powers[:len(words)], out=self.sums[1:])
