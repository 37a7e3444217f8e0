"""Removal of repeated phrases against a plain search of all windows."""

from __future__ import annotations

import random
import re

import pytest

from tasktrail.llm.repeated_phrases import drop_repeated_phrases


def _brute(rows, length):
    texts = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in rows if key is not None}
    seen, gone = set(), {key: set() for key in texts}
    for key in sorted(texts):
        words = texts[key]
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            if window in seen:
                gone[key].update(range(at, at + length))
            seen.add(window)
    return {key: (len(w), len(gone[key]), " ".join(x for i, x in enumerate(w) if i not in gone[key])) for key, w in texts.items()}


@pytest.mark.parametrize("length,most", [(20, 2000), (20, 2), (5, 2000), (5, 1), (1, 2000)])
def test_equals_brute_force(spark, length, most):
    draw = random.Random(length)
    word = lambda: draw.choice(["ab", "é", "ç\u00a0d", "ef", "ghi"]) + str(draw.randrange(30))
    common = [[word() for _ in range(draw.randrange(length, 4 * length))] for _ in range(4)]
    rows = []
    for k in range(150):
        words = []
        for _ in range(draw.randrange(5)):
            words += [word() for _ in range(draw.randrange(2 * length))]
            passage = draw.choice(common)
            words += passage[draw.randrange(3):len(passage) - draw.randrange(3)]
        rows.append((k * 7 % 150, "".join(w + draw.choice([" ", "\n", " \t "]) for w in words)))
    rows += [(200, None), (201, ""), (202, "  \n"), (203, "x " * 90), (204, "x y " * 60 + "x"), (205, "one"),
             (206, rows[3][1]), (207, rows[3][1]), (-5, rows[9][1]), (None, rows[3][1])]
    rows += [rows[8]] * 2  # repeated rows
    table = spark.createDataFrame([(k, t, "c") for k, t in rows], "doc_id bigint, text string, doc string").repartition(6)
    found = drop_repeated_phrases(table, length=length, most=most).collect()
    expected = _brute(rows, length)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.n_removed == 0 and row.kept == " ".join(re.findall(r"[^\x20\x09-\x0D]+", rows[3][1]))
        else:
            assert (row.n_words, row.n_removed, row.kept) == expected[row.doc_id], row.doc_id


def test_empty_table(spark):
    assert drop_repeated_phrases(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
