"""The similarity join against all pairs on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fieldbook.llm import jaccard, neardup

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text: str | None, size: int) -> set:
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets, name = {i: grams(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if sets[a] and name[a] != name[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    return name


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Families of near copies, some linked through others only; shared passages; short, empty and null texts."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE  two", 5: "one two three", 6: "x" * 100, 7: "x" * 100}
    for family in range(6):
        base, passage = rng.choices(words, k=rng.choice([12, 60, 200])), rng.choices(words, k=30)
        for _ in range(30):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.randint(0, len(copy) // 25)):
                copy[at : at + 1] = rng.choices(words[:20], k=rng.randint(0, 2))
            found[len(found)] = " ".join(copy)
            found[len(found)] = " ".join(rng.choices(words, k=20) + passage + rng.choices(words, k=5))
    return found


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1 << 18), (3, 90, 500), (4, 60, 2000)])
def test_join_matches_all_pairs(spark, texts, size, percent, block):
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(spark, table, size, percent, block).collect()}
    want = all_pairs(texts, size, percent)
    assert found == {i: (len(grams(t, size)), want[i]) for i, t in texts.items()}


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c d", 1), (5, "a b c d", 1), (5, "a b c d", 1), (None, "x", 1), (None, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, class int")
    found = sorted(map(tuple, jaccard.similar_documents(spark, table).collect()), key=str)
    assert found == sorted([(None, 1, 5), (5, 1, 5), (5, 1, 5), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard.similar_documents(spark, table.limit(0)).count() == 0


def test_tree_finds_all_pairs():
    rng = np.random.default_rng(4)
    lists = list({x.tobytes(): x for x in (np.flatnonzero(rng.random(12) < 0.7) for _ in range(300)) if len(x)}.values())
    found = set(zip(*(x.tolist() for x in jaccard.SetTree(lists).search(lists, 75, 12))))
    sets = [set(x.tolist()) for x in lists]
    assert found == {(i, k) for i, a in enumerate(sets) for k, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b)}


def test_words_of_any_length_are_hashed_whole(monkeypatch):
    text = "ab cde  fghijklmnop\tq " * 3 + "r" * 40
    want = neardup.word_codes(text).tolist()
    for chunk in range(1, 30):
        monkeypatch.setattr(neardup, "CHUNK", chunk)
        assert neardup.word_codes(text).tolist() == want
