"""Boosted trees for two classes.

A boosting run has hundreds of short steps, each of which needs sums over all
rows. A Spark job costs far more than the sums of a small table. So up to
``TASK_ROWS`` rows are boosted in one job. More rows are dealt to tasks, and
each step is a job that adds up the sums of all tasks; rows never leave their
task. Both ways give the same trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

DEPTH, BINS = 3, 32
TASK_ROWS = 100_000
SHARED_ROWS = 30_000  # rows of a task, about, once they are dealt to many: few enough for steps far shorter than a second
KEPT_TREES = 20  # trees after which the tasks keep their rows' new scores
#: Added to a node's curvature, which keeps the steps of small leaves short; and the least curvature of a leaf.
SHRINK, LEAST_CURVATURE = 1.0, 1.0
#: Slopes are rounded to this share of 1. Their sums are then exact, whatever the order of the rows.
UNIT = 2.0**-20
ANY = float(np.finfo(float).max)  # the limit of a node that is not split: every row is below it


class Tree(NamedTuple):
    """A tree, or its upper levels: the nodes' inputs and last bins on the first side, level by level, and what the leaves add."""

    inputs: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray

    def node(self, codes: np.ndarray) -> np.ndarray:
        """The node that each row has reached."""
        node, row = np.zeros(len(codes), int), np.arange(len(codes))
        for level in range((len(self.inputs) + 1).bit_length() - 1):
            at = node + 2**level - 1
            node = 2 * node + (codes[row, self.inputs[at]] > self.bins[at])
        return node


class Part(NamedTuple):
    """Rows of one task: the bins of their inputs, labels, keys and log odds so far."""

    codes: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    odds: np.ndarray

    def after(self, trees: Sequence[Tree]) -> Part:
        odds = self.odds.copy()
        for tree in trees:
            odds += tree.leaves[tree.node(self.codes)]
        return self._replace(odds=odds)

    def sums(self, upper: Tree, number: int, share: float) -> np.ndarray:
        """Slopes and curvatures of the rows drawn for a tree, by node, input and bin."""
        width = self.codes.shape[1]
        nodes = len(upper.inputs) + 1
        place = (self.codes + (upper.node(self.codes)[:, None] * width + np.arange(width)) * BINS).ravel()
        chance = 1 / (1 + np.exp(-self.odds))
        used = drawn(self.keys, number, share)
        measures = (self.labels - chance, chance * (1 - chance))
        sums = [np.bincount(place, np.repeat(np.rint(m * used / UNIT) * UNIT, width), nodes * width * BINS) for m in measures]
        return np.stack(sums).reshape(2, nodes, width, BINS)


def part_of(rows: Iterable[Row], limits: Sequence[np.ndarray], start: float) -> Part:
    rows = list(rows)
    x = np.array([row.inputs for row in rows], float).reshape(-1, len(limits))
    codes = np.zeros(x.shape, np.uint8)
    for i, own in enumerate(limits):
        codes[:, i] = np.searchsorted(own, x[:, i])
    keys = np.array([row.key for row in rows], np.int64).view(np.uint64)
    return Part(codes, np.array([row.label for row in rows], float), keys, np.full(len(rows), start))


def drawn(keys: np.ndarray, number: int, share: float) -> np.ndarray:
    """Whether each row takes part in the tree of this number, by the row's key."""
    mixed = (keys ^ np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(11)) * 2.0**-53 < share


def best_splits(sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(input, bin, sums of both sides) of each node's best split, from its (slope, curvature) by input and bin."""
    below = sums.cumsum(axis=3)
    whole = below[..., -1:]
    sides = np.stack([below, whole - below])
    worth = (sides[:, 0] ** 2 / (sides[:, 1] + SHRINK)).sum(axis=0) - whole[0] ** 2 / (whole[1] + SHRINK)
    worth[(sides[:, 1] < LEAST_CURVATURE).any(axis=0) | ~allowed[:, None]] = 0.0
    nodes = np.arange(worth.shape[0])
    place = worth.round(9).reshape(len(nodes), -1).argmax(axis=1)
    inputs, bins = np.divmod(place, worth.shape[2])
    unsplit = worth[nodes, inputs, bins] <= 0
    inputs[unsplit], bins[unsplit] = 0, worth.shape[2] - 1
    return inputs, bins, sides[:, :, nodes, inputs, bins]


def grow(measure: Callable[[Tree, int], np.ndarray], width: int, rounds: int, rate: float, share: float, seed: int) -> Iterator[Tree]:
    """The trees, one after the other. ``measure`` gives the sums over all rows in the nodes of the unfinished tree."""
    for number in range(rounds):
        allowed = np.zeros(width, bool)
        allowed[np.random.default_rng([seed, number]).permutation(width)[: int(np.ceil(share * width))]] = True
        tree = Tree(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for _ in range(DEPTH):
            inputs, bins, sides = best_splits(measure(tree, seed * 100_003 + number), allowed)
            tree = Tree(np.append(tree.inputs, inputs), np.append(tree.bins, bins), np.zeros(0))
        slopes, curvatures = sides.transpose(1, 2, 0).reshape(2, -1)
        yield tree._replace(leaves=rate * slopes / (curvatures + SHRINK))


def grow_in_task(part: Part, width: int, share: float, **settings) -> list[Tree]:
    """The trees for rows that are all in one part."""
    trees = []
    for tree in grow(lambda upper, number: part.sums(upper, number, share), width, share=share, **settings):
        trees.append(tree)
        part = part.after([tree])
    return trees


def grow_in_jobs(parts: RDD, width: int, share: float, **settings) -> list[Tree]:
    """The trees for rows in many parts."""
    trees, new = [], []
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)

    def measure(upper: Tree, number: int) -> np.ndarray:
        since = list(new)
        return sum(parts.map(lambda part: part.after(since).sums(upper, number, share)).collect())

    for tree in grow(measure, width, share=share, **settings):
        trees.append(tree)
        new.append(tree)
        if len(new) == KEPT_TREES:
            since, before = new, parts
            parts = before.map(lambda part, since=since: part.after(since)).persist(StorageLevel.MEMORY_AND_DISK)
            parts.count()
            before.unpersist()
            new = []
    parts.unpersist()
    return trees


class BoostedTrees(Estimator):
    """Logistic loss, trees of depth 3; each tree sees ``share`` of the rows and of the inputs.

    The trees depend on the rows, the seed and their number only: a shorter run is the start of a longer one.
    """

    def __init__(self, rounds: int, rate: float, share: float, seed: int):
        super().__init__()
        self.settings = {"rounds": rounds, "rate": rate, "share": share, "seed": seed}

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        key = F.xxhash64(*(c for c, kind in dataset.dtypes if c != "features" and kind != "vector"))
        rows = dataset.select(vector_to_array("features").alias("inputs"), F.col("label").cast("double").alias("label"), key.alias("key"))
        n, mean = rows.agg(F.count("label"), F.avg("label")).first()
        if not n:
            raise ValueError("no rows to learn from")
        mean = min(max(mean, 1e-6), 1 - 1e-6)
        limits, start = bin_limits(rows), float(np.log(mean / (1 - mean)))
        settings = self.settings | {"width": len(limits)}
        tasks = 1 if n < TASK_ROWS else n // SHARED_ROWS
        parts = rows.repartition(tasks).rdd.mapPartitions(lambda own: [part_of(own, limits, start)])
        trees = grow_in_jobs(parts, **settings) if tasks > 1 else parts.map(lambda part: grow_in_task(part, **settings)).first()
        model = BoostedTreesModel()
        model._set(
            start=start,
            inputs=[int(i) for tree in trees for i in tree.inputs],
            limits=[float(limits[i][b]) if b < len(limits[i]) else ANY for tree in trees for i, b in zip(tree.inputs, tree.bins)],
            leaves=[float(v) for tree in trees for v in tree.leaves],
        )
        return model


def bin_limits(rows: DataFrame) -> list[np.ndarray]:
    """Up to ``BINS - 1`` values of each input at which it may be split: its least value and its quantiles."""
    values = rows.select(F.posexplode("inputs").alias("input", "value")).groupBy("input")
    shares = [i / (BINS - 1) for i in range(1, BINS - 1)]
    found = values.agg(F.min("value"), F.max("value"), F.percentile_approx("value", shares, 1000)).orderBy("input").collect()
    return [np.array(sorted({least, *middle} - {most})) for _, least, most, middle in found]


class BoostedTreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Grown trees: adds the class probabilities of ``features`` as ``probability``."""

    start = Param(Params._dummy(), "start", "log odds before the first tree", TypeConverters.toFloat)
    inputs = Param(Params._dummy(), "inputs", "inputs that the nodes of all trees ask for", TypeConverters.toListInt)
    limits = Param(Params._dummy(), "limits", "largest values that go to the first side of each node", TypeConverters.toListFloat)
    leaves = Param(Params._dummy(), "leaves", "what the leaves of all trees add to the log odds", TypeConverters.toListFloat)

    def trees(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs and limits of the nodes, and the leaves, one row per tree."""
        inputs, limits = (np.array(self.getOrDefault(name)).reshape(-1, 2**DEPTH - 1) for name in ("inputs", "limits"))
        return inputs, limits, np.array(self.getOrDefault("leaves")).reshape(-1, 2**DEPTH)

    def first(self, rounds: int) -> BoostedTreesModel:
        """The model after its first trees."""
        inputs, limits, leaves = (part[:rounds].ravel().tolist() for part in self.trees())
        model = BoostedTreesModel()
        model._set(start=self.getOrDefault("start"), inputs=inputs, limits=limits, leaves=leaves)
        return model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start, trees = self.getOrDefault("start"), self.trees()

        def chance(rows: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-start - steps(rows, *trees).sum(axis=1))))

        p = F.pandas_udf(chance, "double")(vector_to_array("features"))
        return dataset.withColumn("_p", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), "_p"))).drop("_p")

    def losses(self, dataset: DataFrame) -> list[float]:
        """Mean log loss on the rows after each tree."""
        start, trees = self.getOrDefault("start"), self.trees()

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                odds = start + steps(batch["inputs"], *trees).cumsum(axis=1)
                lost = np.logaddexp(0, odds) - batch["label"].to_numpy()[:, None] * odds
                yield pd.DataFrame({"number": np.arange(odds.shape[1]), "lost": lost.sum(axis=0), "n": len(batch)})

        parts = dataset.select(vector_to_array("features").alias("inputs"), "label").mapInPandas(add_up, "number long, lost double, n long")
        means = parts.groupBy("number").agg((F.sum("lost") / F.sum("n")).alias("loss"))
        return [r["loss"] for r in means.orderBy("number").collect()]


def steps(rows: pd.Series, inputs: np.ndarray, limits: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """What every tree adds to the log odds of every row."""
    x = np.stack(rows) if len(rows) else np.zeros((0, inputs.max(initial=0) + 1))
    tree, node = np.arange(len(inputs)), np.zeros((len(x), len(inputs)), int)
    for level in range(DEPTH):
        at = node + 2**level - 1
        node = 2 * node + (np.take_along_axis(x, inputs[tree, at], axis=1) > limits[tree, at])
    return leaves[tree, node]
