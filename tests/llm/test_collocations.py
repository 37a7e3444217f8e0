"""Frequent phrases and collocations against a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tasktrail.llm.collocations import collocations, frequent_phrases


def _brute(rows, least, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    found = {key: n for key, n in counts.items() if n >= least}
    ranked = {}
    for (lang, phrase), a in found.items():
        if len(phrase) < 2 or any(other == lang and len(p) > len(phrase) and n >= a
                                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
                                  for (other, p), n in found.items()):
            continue
        score, cut = min((1000 * a * totals[lang] // (found[lang, phrase[:k]] * found[lang, phrase[k:]]), k)
                         for k in range(1, len(phrase)))
        ranked.setdefault(lang, []).append(
            (-score, -a, " ".join(phrase).encode(), found[lang, phrase[:cut]], found[lang, phrase[cut:]]))
    return found, totals, ranked


@pytest.mark.parametrize("slots", [1 << 16, 1 << 20])
def test_counts_and_ranks_equal_brute_force(spark, slots):
    draw = random.Random(3)
    vocabulary = ["the", "The", "köln", "of", "a", "x-ray", "new", "york", " ", "é", "in", "for", "now"]
    rows = []
    for k in range(400):
        words = draw.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=draw.randrange(60))
        if k % 4 == 0:
            words += "once upon a time in the west".split()
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\u0085"]) for w in words)
        rows.append((text, draw.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" . ", "fr"), ("alone", "fr")] + [rows[0]] * 40
    table = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    phrases = frequent_phrases(table, least=12, cycle=3, slots=slots)
    found, totals, ranked = _brute(rows, 12)
    got = phrases.collect()
    assert {(r.label, tuple(r.phrase.split(" "))): r.n for r in got if r.phrase is not None} == found
    assert {r.label: r.n for r in got if r.phrase is None} == {k: n for k, n in totals.items() if n}
    best = collocations(phrases, top=30).collect()
    for lang, own in ranked.items():
        mine = sorted((r for r in best if r.label == lang), key=lambda r: r["rank"])
        assert [(-r.score, -r.a, r.phrase.encode(), r.l, r.r) for r in mine] == sorted(own)[:30]
        assert all(r.n == totals[lang] for r in mine)


def test_empty_table(spark):
    phrases = frequent_phrases(spark.createDataFrame([], "text string, lang string"), cycle=2, slots=1 << 16)
    assert phrases.collect() == [] and collocations(phrases).collect() == []
