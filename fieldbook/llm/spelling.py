"""Group spelling variants: frequent words one edit apart, found with a bidirectional index.

Two words are near if one inserted, deleted or replaced character turns one into
the other. One edit leaves a half of the word as it is, so there are two searches:
match the left half exactly and extend to the right with one error, and the same
from the right end. Both use an FM-index over the delimited vocabulary: the words
that share a beginning are an interval of the sorted beginnings, and one rank
step narrows the interval by a character. What lies behind the error must match
exactly; the ranks of the word endings, the index of the other direction, tell
that in one look-up, so a search takes as many steps as the word has characters.

Near words share their first or last few characters. The vocabulary is dealt by
them into blocks of bounded size; a set of words with equal ends that is too
large for one block is searched block against block.

A word's form is its near word with the most occurrences, if it has enough times
as many; following the forms leads to the word's root.

Defined results: null and empty texts hold no words. Repeated rows count again.
Of near words with equally many occurrences, the first in code-point order is the
form. Words of any length are compared whole. An empty table gives no rows.
Other columns than ``text`` are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.files import stored

#: A word: letters of English and other western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Characters of the vocabulary that one block is meant to hold.
BLOCK_CHARS = 1 << 19


def dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def ending_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of what follows each place of a text up to the next delimiter (0), by prefix doubling."""
    ranks, step, size = dense_ranks(text), 1, len(text)
    delimiters = np.flatnonzero(text == 0)
    left = delimiters[np.searchsorted(delimiters, np.arange(size))] - np.arange(size)
    while step <= left.max(initial=0):
        further = np.zeros(size, np.int64)
        inside = np.flatnonzero(left >= step)
        further[inside] = ranks[inside + step]
        ranks, step = dense_ranks(ranks * (size + 1) + further), 2 * step
    return ranks


class WordIndex:
    """An FM-index of distinct words that extends matches to the right.

    A cut is a place in a word: before its first character, between two, or behind
    the last. Rows are all cuts, sorted by what lies before them, read backwards.
    """

    def __init__(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words], np.int64)
        self.text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.word = np.repeat(np.arange(len(words)), lengths + 1)
        self.start = (np.cumsum(lengths + 1) - lengths - 1)[self.word]
        size = self.size = len(self.text)
        # What lies before a cut, read backwards, is an ending of the reversed text.
        before = ending_ranks(np.append(self.text[-2::-1], 0))[::-1]
        order = np.argsort(before, kind="stable")
        self.low = np.searchsorted(before[order], before)
        self.high = np.searchsorted(before[order], before, "right")
        self.after = ending_ranks(self.text)
        self.steps = np.sort(self.text[order] * (size + 1) + np.arange(size))
        places = self.low * (size + 1) + self.after
        self.place_order = np.argsort(places)
        self.places = places[self.place_order]

    def extend(self, low: np.ndarray, high: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals narrowed to what the characters follow, one rank step each."""
        return tuple(np.searchsorted(self.steps, char * (self.size + 1) + x) for x in (low, high))

    def look_up(self, low: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The word that has this beginning and this ending, or -1."""
        key = low * (self.size + 1) + after
        at = np.minimum(np.searchsorted(self.places, key), self.size - 1)
        return np.where(self.places[at] == key, self.word[self.place_order[at]], -1)

    def near(self, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, near word) whose difference lies behind the first ``exact`` characters of the word."""
        place = np.arange(self.size)
        # Cuts behind the exact part where another word begins alike; a single row is the word itself.
        cut = np.flatnonzero((place - self.start >= exact[self.word]) & (self.high - self.low > 1))
        inside = cut[self.text[cut] != 0]
        found = [(self.word[inside], self.look_up(self.low[inside], self.after[inside + 1]))]  # one character less
        # The characters that can follow each beginning, found once for all words that share it.
        lows, first = np.unique(self.low[cut], return_index=True)
        highs, alphabet = self.high[cut][first], np.unique(self.text[self.text != 0])
        branches = []
        for char in alphabet:
            low, high = self.extend(lows, highs, char)
            has = np.flatnonzero(high > low)
            branches.append(np.stack([has, np.full(len(has), char), low[has]]))
        branches = np.concatenate(branches, axis=1) if branches else np.zeros((3, 0), np.int64)
        branches = branches[:, np.argsort(branches[0], kind="stable")]
        begin = np.searchsorted(branches[0], np.arange(len(lows) + 1))
        node = np.searchsorted(lows, self.low[cut])
        fan = begin[node + 1] - begin[node]
        for part in np.split(np.arange(len(cut)), np.flatnonzero(np.diff(np.cumsum(fan) // (4 * BLOCK_CHARS))) + 1):
            at, n = np.repeat(cut[part], fan[part]), fan[part]
            branch = np.repeat(begin[node[part]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            _, char, low = branches[:, branch]
            found.append((self.word[at], self.look_up(low, self.after[at])))  # one character more
            other = (self.text[at] != 0) & (self.text[at] != char)
            found.append((self.word[at[other]], self.look_up(low[other], self.after[at[other] + 1])))  # another character
        pairs = np.concatenate([np.stack(x) for x in found], axis=1)
        pairs = np.unique(pairs[:, (pairs[1] >= 0) & (pairs[0] != pairs[1])], axis=1)
        return pairs[0], pairs[1]


def near_words(vocabulary: DataFrame, least_length: int, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(word, near) for all distinct words one edit apart; no word is shorter than ``least_length``, 2 or more."""
    end = least_length // 2
    left = F.struct(F.lit(False).alias("back"), F.left("word", F.lit(end)).alias("part"))
    right = F.struct(F.lit(True).alias("back"), F.right("word", F.lit(end)).alias("part"))
    ways = F.explode(F.array(left, right))
    parts = 2 * (vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0) // block_chars + 1
    rows = vocabulary.select("word", ways.alias("way"))
    rows = rows.select("word", "way.back", F.pmod(F.xxhash64("way.part"), F.lit(parts)).alias("part"))
    sizes = rows.groupBy("back", "part").agg(F.ceil(F.sum(F.length("word")) / block_chars).cast("int").alias("blocks"))
    placed = rows.join(sizes, ["back", "part"]).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})

    def search(table: pa.Table) -> pa.Table:
        words, own = table.column("word").to_pylist(), table.column("own").to_numpy()
        lengths = np.array([len(w) for w in words])
        back = table.column("back")[0].as_py()
        exact = lengths - lengths // 2 if back else lengths // 2
        one, other = WordIndex([w[::-1] for w in words] if back else words).near(exact)
        if table.column("x")[0] != table.column("y")[0]:  # pairs within a block are found where it meets itself
            across = own[one] != own[other]
            one, other = one[across], other[across]
        names = table.column("word")
        return pa.table({"word": names.take(pa.array(one)), "near": names.take(pa.array(other))})

    # A block is much work for few bytes, so the number of tasks follows the blocks, not Spark's estimate.
    blocks = placed.repartition(2 * parts, "back", "part", "x", "y").groupBy("back", "part", "x", "y")
    return blocks.applyInArrow(search, "word string, near string").distinct()


def vocabulary(documents: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """(word, n) of the frequent words of all texts, with A-Z in lower case."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return counts.groupBy(lower).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def with_roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root) for all words with a form, given (word, form); every step doubles the way covered."""
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(spark, ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(
    spark: SparkSession, documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent word in ``text``."""
    words = stored(spark, vocabulary(documents, least_length, least_count), "vocabulary")
    pairs = near_words(words.select("word"), least_length)
    named = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = named.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    best = words.join(best, "word", "left").withColumn("is_form", -F.col("best.n") >= times * F.col("n"))
    best = stored(
        spark,
        best.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("is_form"), F.col("best.near")).alias("form"), F.when(F.col("is_form"), -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = with_roots(spark, best.where("form is not null"))
    result = best.join(roots, "word", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
