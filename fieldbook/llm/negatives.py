"""Hard negatives for contrastive training: near misses of an anchor under another label.

Vectors become integers, ``floor(scale * x)``, so scores are exact. Their inner
products come from a residue number system: the components modulo several small
primes are multiplied as float32 matrices, where every sum stays below 2 ** 24,
and the signed scores are put together from the residues by Chinese remaindering.
As many primes are used as the longest vectors in a block need.

Two passes follow. The first scores anchors against rows of their own label and
finds each anchor's best positives. The second scores them against the other
labels and keeps, for every positive, the best rows in a window below the
positive's score: at least ``low`` and at most ``high`` percent of it.

The anchors are written once to the shared work folder and streamed by every
task in blocks, so memory is bounded by one batch and one block whatever the
size of the table or of a label. A task sends on a few rows per anchor and batch.

Defined results: rows take no part if the id, the label or the vector is null,
if the vector is empty or holds a null, NaN or infinite component, or if its
squared length is 2 ** 62 or more, since scores would not fit 64 bits. Only
vectors of equal length are compared. Rows that repeat an id stay separate
candidates; as an anchor, such an id stands for its smallest label and vector. No row is ever
a candidate for its own id. Ties go to the smaller id. A positive with a score
below zero has an empty window. An empty table gives no rows. Further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.files import read_tables
from fieldbook.llm.nearest import integer_vectors
from fieldbook.session import work_folder

ANCHOR_BLOCK = 256

#: Primes below 256, largest first. Their product exceeds 2 ** 63.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

#: Dimensions multiplied at once: 1024 products of residues up to 125 stay below 2 ** 24.
DIMS = 1024


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime / 2 and prime / 2 of whole numbers below 2 ** 24, as float32."""
    for _ in range(2):  # rounding in the first step may leave a residue one prime too far out
        values = values - np.float32(prime) * np.rint(values * np.float32(1 / prime))
    return values


def residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Centred residues of whole numbers of any size."""
    return centred(np.fmod(vectors, prime).astype(np.float32), prime)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number rows, as 64-bit integers."""
    bound = 2 * np.sqrt((left**2).sum(axis=1).max(initial=0) * (right**2).sum(axis=1).max(initial=0)) * 1.001 + 2
    scores, scale, used = np.zeros((len(left), len(right)), np.int64), 1, []
    digits: list[np.ndarray] = []
    for prime in PRIMES:
        a, b = residues(left, prime), residues(right, prime)
        rest = np.zeros(scores.shape, np.float32)
        for at in range(0, left.shape[1], DIMS):
            rest = centred(rest + centred(a[:, at : at + DIMS] @ b[:, at : at + DIMS].T, prime), prime)
        # Mixed radix digits: take off the digits found so far, dividing by their primes.
        for digit, earlier in zip(digits, used):
            rest = centred((rest - digit) * np.float32(pow(earlier, -1, prime)), prime)
        digits.append(rest)
        used.append(prime)
        with np.errstate(over="ignore"):  # sums beyond 64 bits wrap back into range
            scores += rest.astype(np.int64) * np.array(scale % 2**64, np.uint64).astype(np.int64)
        scale *= prime
        if scale > bound:
            break
    return scores


def labelled_vectors(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, ids, labels, whole-number vectors), by vector length, of a batch of id, label and vector; ids ascend."""
    known = pa.array(np.arange(len(batch)), mask=~np.asarray(batch.column(0).is_valid()) | ~np.asarray(batch.column(1).is_valid()))
    for rows, vectors in integer_vectors(pa.RecordBatch.from_arrays([known, batch.column(2)], ["row", "vector"]), scale):
        short = (vectors**2).sum(axis=1) < 2.0**62
        rows, vectors = rows[short], vectors[short]
        ids, labels = (np.asarray(batch.column(i).take(pa.array(rows))).astype(np.int64) for i in (0, 1))
        order = np.argsort(ids, kind="stable")
        if len(order):
            yield rows[order], ids[order], labels[order], vectors[order]


def first_hits(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest wanted scores of each row; of equal scores the first columns."""
    rows, columns = np.nonzero(wanted)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]


def score_anchors(candidates: DataFrame, folder: str, columns: list[str], scale: int, select: Callable, schema: str) -> DataFrame:
    """Apply ``select(block, rows, anchor ids, anchor labels, ids, labels, scores)`` to every block of anchors and batch."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, labels, vectors in labelled_vectors(batch, scale):
                for block in read_tables(folder, columns, ANCHOR_BLOCK):
                    for rows, anchor_ids, anchor_labels, anchors in labelled_vectors(block, scale):
                        if anchors.shape[1] == vectors.shape[1]:
                            found = select(block, rows, anchor_ids, anchor_labels, ids, labels, exact_scores(anchors, vectors))
                            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names)

    names = [x.split()[0] for x in schema.split(", ")]
    return candidates.mapInArrow(search, schema)


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
    low: int = 80, high: int = 100, scale: int = 256,
) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    ``vectors`` holds id, whole-number label and vector in its first three columns;
    ``is_anchor`` is a condition on them. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score, negative_score and positive_rank.
    """
    names = [F.col(x) for x in vectors.columns[:3]]
    rows = vectors.select(names[0].cast("long").alias("id"), names[1].cast("long").alias("label"), names[2].alias("vector"), is_anchor.alias("anchor"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    anchors = rows.where(F.col("anchor") & usable).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    folder = f"{work_folder(spark, 'anchors')}/table"
    anchors.select("id", "row.*").write.parquet(folder)
    rows = rows.select("id", "label", "vector")

    def same_label(block, at, anchor_ids, anchor_labels, ids, labels, scores):
        wanted = (anchor_labels[:, None] == labels) & (anchor_ids[:, None] != ids)
        row, column = first_hits(scores, wanted & (scores >= kth_best(scores, wanted, positives)), positives)
        return anchor_ids[row], ids[column], scores[row, column]

    best = score_anchors(rows, folder, ["id", "label", "vector"], scale, same_label, "anchor_id long, positive_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    best = best.withColumn("positive_rank", F.row_number().over(order)).where(F.col("positive_rank") <= positives)
    found = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_rank", "positive_id", "score"))).alias("found"))
    with_positives = f"{work_folder(spark, 'anchors')}/table"
    anchors = spark.read.parquet(folder).join(found, F.col("id") == F.col("anchor_id"))
    anchors.select("id", "label", "vector", F.col("found.positive_id").alias("to"), F.col("found.score").alias("scores")).write.parquet(with_positives)

    def other_label(block, at, anchor_ids, anchor_labels, ids, labels, scores):
        to, limits = (block.column(i).take(pa.array(at)).to_pylist() for i in (3, 4))
        other, parts = anchor_labels[:, None] != labels, []
        for rank in range(positives):
            has = np.flatnonzero([len(x) > rank for x in to])
            top = np.array([limits[a][rank] for a in has], np.int64)
            least = np.array([-(-low * limits[a][rank] // 100) for a in has], np.int64)
            most = np.array([high * limits[a][rank] // 100 for a in has], np.int64)
            own = scores[has]
            wanted = other[has] & (own >= least[:, None]) & (own <= most[:, None])
            row, column = first_hits(own, wanted & (own >= kth_best(own, wanted, negatives)), negatives)
            positive = np.array([to[a][rank] for a in has], np.int64)
            parts.append((anchor_ids[has][row], positive[row], np.full(len(row), rank + 1), ids[column], top[row], own[row, column]))
        return [np.concatenate(x) for x in zip(*parts)]

    schema = "anchor_id long, positive_id long, positive_rank long, negative_id long, positive_score long, negative_score long"
    hard = score_anchors(rows, with_positives, ["id", "label", "vector", "to", "scores"], scale, other_label, schema)
    order = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score", F.col("positive_rank").cast("int"))


def kth_best(scores: np.ndarray, wanted: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest wanted score of each row, as a column; the lowest possible one where fewer are wanted."""
    least = np.iinfo(np.int64).min
    if scores.shape[1] <= k:
        return np.full((len(scores), 1), least)
    return np.partition(np.where(wanted, scores, least), -k, axis=1)[:, -k, None]
