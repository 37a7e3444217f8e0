"""Token counts that follow edits without encoding the whole text again.

A document's pre-tokens are the leaves of a segment tree that sums characters and tokens.
An edit finds its leaves by descending on characters.  They are split and encoded again
together with a little text before them, and after them up to where the old split fits the
new one, since what follows then splits as before.  Only the sums above these leaves change.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasktrail.llm.bpe import ByteBpe
from tasktrail.llm.bytetext import text_chunks
from tasktrail.llm.pretokens import PieceIds, pretoken_starts


@cache
def _counter(tokenizer: str):
    """Splits text into pre-tokens and counts a pre-token's tokens."""
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True

    @lru_cache(1 << 18)
    def count(piece: str) -> int:
        return len(library.encode(piece, add_special_tokens=False).ids)

    return library.pre_tokenizer.pre_tokenize_str, count


@cache
def _pieces(tokenizer: str) -> PieceIds:
    return PieceIds(ByteBpe(tokenizer).encode)


class TokenTree:
    """One text's pre-tokens, with sums of characters and tokens over them."""

    def __init__(self, text: str, sizes: np.ndarray, tokens: np.ndarray, split, count):
        self.text, self.split, self.count = text, split, count
        self.width = 1 << max(len(sizes) - 1, 0).bit_length()
        self.leaves = max(len(sizes), 1)
        self.firsts = np.append(0, np.cumsum(sizes)).tolist()
        self.changed: dict[int, str] = {}
        sums = np.zeros((2, 2 * self.width), np.int64)
        sums[:, self.width:self.width + len(sizes)] = sizes, tokens
        level = self.width
        while level > 1:
            sums[:, level // 2:level] = sums[:, level:2 * level:2] + sums[:, level + 1:2 * level:2]
            level //= 2
        self.sizes, self.tokens = sums.tolist()

    def leaf(self, index: int) -> str:
        """Text of a leaf: a pre-token, several after edits that made more of them, or none."""
        if index in self.changed:
            return self.changed[index]
        return self.text[self.firsts[index]:self.firsts[index + 1]] if index + 1 < len(self.firsts) else ""

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at a place, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place - start >= self.sizes[node]:
                start += self.sizes[node]
                node += 1
        return min(node - self.width, self.leaves - 1), start

    def _put(self, index: int, text: str, tokens: int) -> None:
        self.changed[index] = text
        node = index + self.width
        size, more = len(text) - self.sizes[node], tokens - self.tokens[node]
        while node:
            self.sizes[node] += size
            self.tokens[node] += more
            node //= 2

    def edit(self, start: int, end: int, new: str) -> int:
        """Replace the characters from start to end by `new`; returns how many were encoded."""
        total = self.sizes[1]
        start, end = min(max(start, 0), total), min(max(end, start, 0), total)
        first, at = self._find(max(min(start, total - 1), 0))
        for _ in range(2):  # the split before an edit looks no further ahead than this
            first -= first > 0
            while first and not self.leaf(first):
                first -= 1
        at = self._start(first)
        old, bounds, last = "", {}, first
        while last < self.leaves and at + len(old) <= end:
            old += self.leaf(last)
            last += 1
        region = old[:start - at] + new + old[end - at:]
        step = 2
        while True:
            # Where old leaves start in the new text, from the edit's end on.
            bounds[len(region)] = last
            upto = min(last + step, self.leaves)
            for k in range(last, upto):
                region += self.leaf(k)
                bounds.setdefault(len(region), k + 1)
            last = upto
            pieces, stop = [], None
            for piece, (a, b) in self.split(region):
                pieces.append(region[a:b])
                if b in bounds and (b < len(region)):
                    stop = bounds[b]
                    break
            if stop is not None or last >= self.leaves:
                break
            step *= 2
        stop = self.leaves if stop is None else stop
        slots = stop - first
        if len(pieces) > slots:
            pieces[slots - 1:] = [pieces[slots - 1:]]
        for k in range(slots):
            part = pieces[k] if k < len(pieces) else []
            part = [part] if isinstance(part, str) else part
            self._put(first + k, "".join(part), sum(map(self.count, part)))
        return sum(len(self.leaf(k)) for k in range(first, stop))

    def _start(self, index: int) -> int:
        """Characters before a leaf."""
        node, before = index + self.width, 0
        while node > 1:
            if node & 1:
                before += self.sizes[node - 1]
            node //= 2
        return before


def count_after_edits(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                      edits: str = "edits") -> DataFrame:
    """key, tokens_before, tokens_after, n_chars and encoded_chars of each text and its edits.

    edits: array of (start, end, text), each replacing a range of code points in the text as
    the edits before it left it; ranges beyond the text are cut to it.  encoded_chars counts
    what the edits made necessary to encode again.  Null texts read as empty, null edits as
    none, a null replacement as a deletion.  Special tokens' strings count as plain text.
    Repeated rows are counted each; other columns are ignored.
    """
    def run(batches):
        pieces, (split, count) = _pieces(tokenizer), _counter(tokenizer)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                starts = pretoken_starts(data, offsets)
                tokens, _ = pieces.of(data, starts)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                sizes = np.diff(chars[np.append(starts, len(data))])
                rows = np.searchsorted(starts, offsets)
                whole, asked = data.tobytes(), batch.column("edits").slice(first, end - first).to_pylist()
                out = []
                for k, changes in enumerate(asked):
                    a, b = rows[k], rows[k + 1]
                    before = after = int(tokens[a:b].sum())
                    size, encoded = int(sizes[a:b].sum()), 0
                    if changes:
                        tree = TokenTree(whole[offsets[k]:offsets[k + 1]].decode(), sizes[a:b], tokens[a:b], split, count)
                        for x in changes:
                            encoded += tree.edit(x["start"] or 0, x["end"] or 0, x["text"] or "")
                        after, size = tree.tokens[1], tree.sizes[1]
                    out.append((before, after, size, encoded))
                numbers = np.array(out, np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, end - first), *map(pa.array, numbers.T.copy())],
                    ["key", "tokens_before", "tokens_after", "n_chars", "encoded_chars"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(edits).alias("edits"))
            .mapInArrow(run, f"key {kind}, tokens_before bigint, tokens_after bigint, n_chars bigint, encoded_chars bigint")
            .withColumnRenamed("key", key))
