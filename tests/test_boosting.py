import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fieldbook.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 4)).round(2)
    chance = 1 / (1 + np.exp(-(2 * x[:, 0] - 1.5 * (x[:, 1] > 0) * x[:, 2])))
    table = [(i, float(rng.random() < p), [float(v) for v in values]) for i, (p, values) in enumerate(zip(chance, x))]
    made = spark.createDataFrame(table, "id long, label double, x array<double>")
    return made.select("id", "label", array_to_vector("x").alias("features")).cache()


def fitted(rows, rounds=60):
    return boosting.BoostedTrees(rounds, rate=0.1, share=0.8, seed=5).fit(rows)


def test_boosting_learns_and_starts_from_the_mean(rows):
    model = fitted(rows)
    losses = model.losses(rows)
    mean = rows.agg(F.avg("label")).first()[0]
    alone = -(mean * np.log(mean) + (1 - mean) * np.log(1 - mean))
    assert losses[0] < alone and losses[-1] < 0.75 * alone
    assert model.first(7).losses(rows) == pytest.approx(losses[:7])


def test_boosting_takes_one_job_for_all_trees_of_a_small_table(spark, rows):
    def jobs(rounds):
        group = f"boosting-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        fitted(rows, rounds)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(40) == jobs(2)


def test_many_tasks_grow_the_same_trees(rows, monkeypatch):
    alone = fitted(rows, 30).trees()
    monkeypatch.setattr(boosting, "TASK_ROWS", 2000)
    monkeypatch.setattr(boosting, "SHARED_ROWS", 800)
    assert all(np.array_equal(a, b) for a, b in zip(alone, fitted(rows, 30).trees()))
