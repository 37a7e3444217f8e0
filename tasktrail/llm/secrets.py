"""Finding credentials in whole texts: known shapes, and strings too random to be words.

The second kind comes from the entropy of a window that slides over each candidate string.
Counts of the characters in the window are kept up to date as it moves, so each step costs
the same whatever the window's length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.llm.bytetext import add_columns

KINDS = ("assign", "access", "hex", "entropy")
_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# A word, or words joined by marks as in paths and names: lower case, capitalized or upper case.
_WORDS = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+|\Z))+")

# Bits per character from which a window is random, by the characters its string is made of.
LIMITS = ((re.compile(r"[0-9A-Fa-f]+"), 3.2), (re.compile(r"[A-Za-z]+"), 3.6),
          (re.compile(r"[A-Za-z0-9]+"), 3.7), (re.compile(r".+"), 3.8))
# Strings that look random and are no secrets: UUIDs, plain numbers and dates.
ALLOWED = (r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", r"[0-9+/_=-]+")


def peak_entropy(string: str, window: int) -> float:
    """The highest Shannon entropy, in bits per character, of any window of the string."""
    window = min(window, len(string))
    counts = Counter(string[:window])
    # Entropy is log2(window) - total / window, where total sums n * log2(n) over the counts.
    term = [0.0, *(n * math.log2(n) for n in range(1, window + 2))]
    total = least = sum(term[n] for n in counts.values())
    for gone, new in zip(string, string[window:]):
        if gone != new:
            n = counts[gone]
            total += term[n - 1] - term[n]
            counts[gone] = n - 1
            n = counts[new]
            total += term[n + 1] - term[n]
            counts[new] = n + 1
            least = min(least, total)
    return math.log2(window) - least / window if window else 0.0


def secret_spans(text: str, allowed: re.Pattern, window: int = 20) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret, in order."""
    found = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    first = 0
    for m in _CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        at = m.start()
        while first < len(known) and known[first][1] <= at:
            first += 1
        # What known shapes leave of the string can be a secret of its own.
        for start, end in [*known[first:bisect_left(known, (m.end(),))], (m.end(), m.end())]:
            if start - at >= 20:
                string = text[at:start]
                limit = next(bits for kind, bits in LIMITS if kind.fullmatch(string))
                if not (_WORDS.fullmatch(string) or allowed.fullmatch(string)) and peak_entropy(string, window) >= limit:
                    found.append((at, 3, start))
            at = max(at, end)
    return sorted(found)


def _allow(patterns: Sequence[str]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)")


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """`docs` with `secrets`, an array of (kind, start, end) in code points, end exclusive.

    Kinds: assign (a value given to a password-like name), access (cloud access keys), hex
    (long lower-case hexadecimal strings) and entropy (other random strings, or what
    these kinds leave of one, of 20 or more characters, that match none of the `allowed`
    patterns whole).  Letters written like words, in one case or capitalized, alone or joined
    by marks, are not random.  Ordered by start, then kind.
    Null and empty texts have none.  An input column named `secrets` is replaced.
    """
    def compute():
        allow = _allow(allowed)

        def work(data, offsets):
            whole = data.tobytes()
            rows = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in
                     secret_spans(whole[first:end].decode(), allow)]
                    for first, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            return (pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                       ("end", pa.int32())]))),)
        return work

    return add_columns(docs, "secrets array<struct<kind:string,start:int,end:int>>", compute, text)


def redacted(text: str, mark: str, allow: re.Pattern) -> str:
    """`text` with a mark for every secret, or for several that overlap."""
    pieces, at = [], 0
    for start, _, end in secret_spans(text, allow):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]",
                   allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """`docs` with every secret in `text` replaced by a mark; overlapping ones share a mark.

    Secrets are those of `find_secrets`.  All other columns, and null texts, stay as they are.
    """
    def compute():
        allow = _allow(allowed)

        def work(data, offsets):
            whole = data.tobytes()
            return (pa.array([redacted(whole[first:end].decode(), mark, allow)
                              for first, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.string()),)
        return work

    clean = "clean"
    while clean in {c.lower() for c in docs.columns}:
        clean += "_"
    found = add_columns(docs, f"{clean} string", compute, text)
    return found.withColumn(text, F.when(F.col(text).isNotNull(), F.col(clean))).select(*docs.columns)
