"""Spelling variants against every pair of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from sunledger.llm import spelling


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdefgé"])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters):
    dice = random.Random(letters)
    words = {"".join(dice.choices(letters, k=dice.randint(5, 8))) for _ in range(150)}
    words |= {w[:i] + dice.choice(letters) + w[i + dice.randint(0, 1) :] for w in list(words) for i in (0, 2, len(w))}
    words |= {"a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 150}
    counts = {w: int(3 * 2 ** dice.uniform(0, 6)) for w in words if len(w) > 4}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == _expected(counts)


def test_words_are_counted_with_their_misspellings(spark):
    dice = random.Random(1)
    texts = [" ".join(dice.choices(["Éclair", "straße", "letters", "ABCDE", "four", "naïvely×x"], k=80)) + "!x9letters" for _ in range(60)]
    texts += [None, "", "letters " * 3]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            at = h % len(word)
            counts[word if h % 97 else word[:at] + word[at + 1 :]] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3} and len(found) > 5
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0


def test_pivots_do_not_overlap():
    assert spelling.pivots([(0, 3), (1, 4), (2, 1)]) == [(2, 1), (0, 3)]
    assert spelling.pivots([(0, 3), (1, 4), (5, 6)]) == [(0, 3), (5, 6)]
