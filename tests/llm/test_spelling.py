"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldbook.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(seed: int, n: int, letters: str = "abé") -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(n)})


@pytest.mark.parametrize("block", [200, 1 << 19])
def test_near_words_match_brute_force(spark, block):
    words = [*made_up_words(1, 300), "a" * 5000, "a" * 5001, "a" * 2500 + "b" + "a" * 2499, "\U0001f600" * 6, "\U0001f600" * 7]
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), 6, block).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in words for b in words if a != b and one_edit(a, b))


def test_variants_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", "12 -- 34", "ABABAB abābab", "short"]
    for word in made_up_words(3, 200, "abÀ"):
        texts += [f"{word.upper() if word.isascii() else word}, x1{word}."] * rng.choice([1, 2, 3, 3, 15, 80, 400])
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    letters = {chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]}
    runs = "".join(c if c in letters else " " for t in texts for c in f"{t or ''} ").split()
    n = {w: k for w, k in Counter(r.translate(lower) for r in runs).items() if len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in form.items() if n[v] >= 5 * n[w]}
    want = []
    for word in n:
        root = word
        while root in form:
            root = form[root]
        want.append((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    found = sorted(map(tuple, spelling.spelling_variants(spark, table).collect()))
    assert found == sorted(want) and any(form.get(v) for v in form.values())
    assert spelling.spelling_variants(spark, table.where(F.lit(False))).count() == 0
