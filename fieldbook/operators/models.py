"""Model fitting helpers on Spark ML: feature vectors, saved pipelines, scores.

Models are Spark ML pipelines (a ``VectorAssembler`` that fixes the input
order, then the estimator), trained on executors and saved with their input
order. Scoring always goes through the saved pipeline, so a score produced
now and one produced later from the same folder are the same.

A fitted pipeline is kept per process under a key made of the model's name,
its settings and the size and modification time of every input file; a job
that needs the same model again reuses the pipeline loaded from its folder
instead of training it twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.session import work_folder

#: Rows that one task reads in an iterative fit, about. A fit runs many short jobs; for a small table one task a job is the fastest.
FIT_ROWS = 100_000
#: Forests that grow side by side, and trees in each.
FOREST_PARTS, PART_TREES = 10, 50

_SAVED: dict[str, str] = {}
_LOADED: dict[str, PipelineModel] = {}


def input_signature(spark: SparkSession, paths: Sequence[str]) -> str:
    """Length and modification time of every file under ``paths``, hashed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def assembler(inputs: Sequence[str], out: str = "features", invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid=invalid)


def saved_pipeline(
    spark: SparkSession,
    name: str,
    key: str,
    train: Callable[[], DataFrame],
    stages: Callable[[], list],
) -> PipelineModel:
    """Fit ``stages`` on ``train()``, save the pipeline, and return it as loaded back.

    The same ``name`` and ``key`` in one process reuse the saved folder and
    the pipeline loaded from it; loading a large forest costs seconds.
    """
    full_key = f"{name}|{key}"
    path = _SAVED.get(full_key)
    if path is None:
        with persisted(train()) as rows, persisted(in_fit_parts(rows)) as rows:
            fitted = fit_stages(stages(), rows)
        path = f"{work_folder(spark, 'models')}/{name}"
        fitted.write().overwrite().save(path)
        _SAVED[full_key] = path
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    return _LOADED[path]


def in_fit_parts(rows: DataFrame) -> DataFrame:
    """The rows in partitions of about ``FIT_ROWS``."""
    return rows.coalesce(rows.count() // FIT_ROWS + 1)


def fit_stages(stages: Sequence, rows: DataFrame) -> PipelineModel:
    """Fit the stages in order; forests, which all read the same columns, grow side by side."""
    forests = [stage for stage in stages if isinstance(stage, RandomForestClassifier)]
    if not forests:
        return Pipeline(stages=list(stages)).fit(rows)
    first = stages.index(forests[0])
    before = Pipeline(stages=list(stages[:first])).fit(rows)
    with persisted(before.transform(rows)) as ready, ThreadPoolExecutor(max_workers=FOREST_PARTS) as pool:
        ready.count()
        grown = list(pool.map(lambda forest: forest.fit(ready), forests))
    return PipelineModel(stages=[*before.stages, *grown, *stages[first + len(forests) :]])


class MeanProbability(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Mean of the class probabilities of several two-class models."""

    def __init__(self, inputs: Sequence[str] = (), output: str = "probability"):
        super().__init__()
        self._set(inputCols=list(inputs), outputCol=output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        mean = [reduce(Column.__add__, (class_probability(c, index) for c in cols)) / len(cols) for index in (0, 1)]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*mean))).drop(*cols)


def forest_in_parts(parts: int = FOREST_PARTS, trees: int = PART_TREES, seed: int = 0, **settings) -> list:
    """Stages for a forest of ``parts * trees`` trees: smaller forests with seeds of their own, and their mean.

    Spark grows all trees of a forest in step, and sends every task the trees grown so far unless each row
    keeps its place in them. Several forests with kept places use all cores even on a small table.
    """
    forests = [
        RandomForestClassifier(
            numTrees=trees, seed=seed + part, cacheNodeIds=True, probabilityCol=f"probability_{part}", rawPredictionCol="", predictionCol="", **settings
        )
        for part in range(parts)
    ]
    return [*forests, MeanProbability([f.getProbabilityCol() for f in forests])]


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` in executor memory (spilling to disk) while an iterative fit reads it.

    Iterative learners pass over their input many times; without this every
    pass would recompute the whole plan that produced the training rows.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def saved_path(name: str, key: str) -> str | None:
    return _SAVED.get(f"{name}|{key}")


def class_probability(col: str = "probability", index: int = 1) -> Column:
    """Probability of one class from a Spark ML probability vector."""
    return vector_to_array(col)[index]


def stratified_fold(label: str, row_key: Sequence[str], folds: int, seed: int) -> Callable[[DataFrame], DataFrame]:
    """Assign ``_fold`` in 0..folds-1 so each label's rows spread evenly over the folds.

    Each row gets a seeded hash; per label, approximate quantiles of that hash
    cut the rows into ``folds`` equal parts. The cut points are one small row
    per label, so no label's rows are gathered in one task.
    """

    def apply(df: DataFrame) -> DataFrame:
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key])
        keyed = df.withColumn("_h", h)
        probs = [i / folds for i in range(1, folds)]
        cuts = keyed.groupBy(label).agg(F.percentile_approx("_h", probs, 100000).alias("_cuts"))
        return (
            keyed.join(cuts, label, "left")
            .withColumn("_fold", F.size(F.filter("_cuts", lambda c: c < F.col("_h"))))
            .drop("_h", "_cuts")
        )

    return apply


def hash_fraction(seed: int, cols: Sequence[str]) -> Column:
    """A seeded pseudo-uniform number in [0, 1) from the values of ``cols``.

    It depends only on the row's values, so a split made with it is the same
    however the data is partitioned or ordered.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
