"""Spelling variants against a comparison of all pairs of words.  All words here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eventide.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences: list[str], min_length: int, ratio: int) -> list[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if n >= 2 and len(w) >= min_length}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v.encode()), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.fixture(scope="module")
def occurrences():
    """Words over few letters, so that many are near; chains of ever rarer forms; ties; a word of 70 letters."""
    rng = random.Random(3)
    words = []
    for _ in range(150):
        words += ["".join(rng.choice("abé") for _ in range(rng.choice([3, 4, 5, 6])))] * rng.choice([1, 2, 3, 20, 60])
    words += ["correct"] * 900 + ["corect"] * 60 + ["corct"] * 4 + ["orrect"] * 60 + ["x" * 70] * 30 + ["x" * 69 + "y"] * 2 + ["x" * 71] * 2
    return words


@pytest.mark.parametrize("symbols", [None, 2, 9])
def test_near_words_equal_all_pairs(spark, occurrences, symbols):
    counts = Counter(occurrences)
    found = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), symbols).collect()
    assert sorted((r.word, r.near, r.near_n) for r in found) == sorted((a, b, counts[b]) for a in counts for b in counts if one_edit_apart(a, b))


def test_variants_equal_all_pairs(spark, occurrences):
    df = spark.createDataFrame([(w, i, "other") for i, w in enumerate([*occurrences, None, None, ""])], "word string, n long, near string")
    got = spelling.variants(df, min_length=3, ratio=3).select("word", "form", "root", "n", "n_near", "form_n")
    assert sorted(tuple(r) for r in got.collect()) == expected(occurrences, 3, 3)
    assert spelling.variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.variants(df, ratio=1)


def test_words_are_whole_runs_of_letters(spark):
    texts = [(1, "Éclairs, ABCDEFGhi1jklmnop x short"), (2, None), (3, ""), (4, "漢字" * 9), (None, "straßen-schild"), (5, "longest " * 3000), (6, "ABCDEFGÀ")]
    df = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, word string")
    got = [(r.doc_id, r.word) for r in spelling.long_words(df).collect() if r.doc_id != 5]
    assert sorted(got, key=str) == sorted([(1, "Éclairs"), (1, "abcdefghi"), (1, "jklmnop"), (None, "straßen"), (6, "abcdefgÀ")], key=str)
    assert spelling.long_words(df).where("doc_id = 5 AND word = 'longest'").count() == 3000
