"""Exact top-k search by inner product: columnar branch and bound.

Vectors become integers, ``floor(scale * x)``. Each task holds a batch of
candidates in vertical layout (one row per dimension) and adds up inner
products one block of dimensions at a time. What the remaining dimensions can
still add is at most the product of the remaining lengths, so candidates whose
best case lies under a query's k-th best sure score are dropped and the
survivors are compacted before the next block.

The queries are written once to the shared work folder and streamed by every
task in blocks, so memory is bounded by one batch and one block whatever the
number of queries; each (query, batch) sends on k rows at most.

Defined results: vectors that are null, empty or hold a null, NaN or infinite
component take no part, nor do rows without an id. Only vectors of equal
length are compared. Rows that repeat an id stay separate candidates; as a
query, such an id stands for its smallest vector. No row is ever a candidate
for its own id. Ties go to the smaller id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.files import read_tables
from fieldbook.session import work_folder

QUERY_BLOCK = 256
DIMS_BLOCK = 16


def integer_vectors(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, one row of whole numbers per vector) for each vector length in a batch of (id, vector)."""
    ids, lists = batch.column(0), batch.column(1)
    lengths = np.asarray(lists.value_lengths().fill_null(0))
    flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    known = np.asarray(ids.is_valid())
    for length in np.unique(lengths[known & (lengths > 0)]):
        rows = np.flatnonzero(known & (lengths == length))
        values = flat[starts[rows][:, None] + np.arange(length)]
        finite = np.isfinite(values).all(axis=1)
        if finite.any():
            yield np.asarray(ids.take(pa.array(rows[finite]))).astype(np.int64), np.floor(values[finite] * scale)


def best_in_batch(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, floors: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query index, ids, scores) of each query's k best candidates in one batch.

    ``floors`` holds a k-th best score per query that earlier batches have
    already reached; it is raised in place.
    """
    exact = np.abs(queries).max() * np.abs(vectors).max() * vectors.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    columns, queries = np.ascontiguousarray(vectors.T.astype(kind)), queries.astype(kind)
    cuts = list(range(0, len(columns), DIMS_BLOCK))

    def lengths_left(rows: np.ndarray) -> np.ndarray:
        """Length of what lies behind each block, a little enlarged against rounding."""
        squares = np.add.reduceat(rows.astype(np.float64) ** 2, cuts, axis=0)
        return np.sqrt(squares[::-1].cumsum(axis=0)[::-1] - squares) * (1 + 1e-9) + 1e-6

    left, query_left = lengths_left(columns), lengths_left(queries.T)
    first = queries[:, :DIMS_BLOCK] @ columns[:DIMS_BLOCK]
    for q in range(len(queries)):
        alive = np.flatnonzero(ids != query_ids[q])
        scores = first[q, alive]
        for block, cut in enumerate(cuts):
            if block:
                scores = scores + queries[q, cut : cut + DIMS_BLOCK] @ columns[cut : cut + DIMS_BLOCK, alive]
            slack = left[block, alive] * query_left[block, q]
            if len(scores) >= k:
                floors[q] = max(floors[q], np.partition(scores - slack, len(scores) - k)[len(scores) - k])
            keep = scores + slack >= floors[q]
            if not keep.all():
                alive, scores = alive[keep], scores[keep]
        order = np.lexsort((ids[alive], -scores))[:k]
        yield q, ids[alive][order], scores[order].astype(np.int64)


def top_matches(
    spark: SparkSession, candidates: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256
) -> DataFrame:
    """The k best candidates of every query; both tables hold (id, vector) in their first two columns.

    Returns query_id, rank (from 1), vec_id, score.
    """
    def pair(table: DataFrame) -> DataFrame:
        return table.select(F.col(table.columns[0]).cast("long").alias("id"), F.col(table.columns[1]).alias("vector"))

    folder = f"{work_folder(spark, 'queries')}/table"
    pair(queries).groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for ids, vectors in integer_vectors(batch, scale):
                for number, block in enumerate(read_tables(folder, ["id", "vector"], QUERY_BLOCK)):
                    for query_ids, values in integer_vectors(block, scale):
                        if values.shape[1] != vectors.shape[1]:
                            continue
                        floor = floors.setdefault((number, values.shape[1]), np.full(len(query_ids), -np.inf))
                        found = list(best_in_batch(query_ids, values, ids, vectors, k, floor))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.repeat(query_ids[[q for q, _, _ in found]], [len(x) for _, x, _ in found])),
                                pa.array(np.concatenate([x for _, x, _ in found])),
                                pa.array(np.concatenate([x for _, _, x in found])),
                            ],
                            ["query_id", "vec_id", "score"],
                        )

    best = pair(candidates).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best matches among all embeddings for every fiftieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(spark, vectors, vectors.where(F.col("vec_id") % 50 == 0))
