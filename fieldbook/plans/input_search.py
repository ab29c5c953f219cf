"""Which pre-snap inputs predict fourth-down conversion best?

A penalised logistic model is fitted on every combination of the inputs. All
combinations are fitted together: each pass over the training rows adds up the
slopes and curvatures of every model, so the search costs a few passes, not a
few for each of the 127 models. Only these sums, a fixed number, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.metrics import score_metrics_by
from fieldbook.operators.models import persisted
from fieldbook.plans.football import attach_matchup_strength, fourth_down_attempts
from fieldbook.plans.fourth_down_models import LABEL, MODEL_INPUTS, complete
from fieldbook.sources.tables import read_table

TRAIN, COMPARE, TEST = (2021, 2023), (2024, 2024), (2025, 2025)
SLICE = 4096  # rows whose scores under all models are held at once
PASSES = 100
SEARCH_SCHEMA = "inputs string, n_inputs int, auc double, log_loss double, best boolean, test_auc double, test_log_loss double"


def scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log odds by row and model, added up input by input, so that equal rows get equal scores wherever they stand."""
    total = np.zeros((len(x), len(weights)))
    for column, weight in zip(x.T, weights.T):
        total += column[:, None] * weight
    return total


def with_ones(rows: pd.DataFrame, inputs: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(inputs)].to_numpy(float)])


def summed(rows: DataFrame, inputs: Sequence[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log loss, slopes, curvatures) of every model at ``weights``, summed over all rows."""
    models, width = weights.shape
    inputs = list(inputs)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((models, 1 + width + width * width))
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start : start + SLICE]
                x, y = with_ones(part, inputs), part["label"].to_numpy(float)[:, None]
                odds = scores(x, weights)
                p = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
                total[:, 0] += (np.logaddexp(0, odds) - y * odds).sum(axis=0)
                total[:, 1 : 1 + width] += (p - y).T @ x
                total[:, 1 + width :] += (p * (1 - p)).T @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    parts = rows.select("label", *inputs).mapInPandas(add_up, "place int, value double")
    total = np.zeros(models * (1 + width + width * width))
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    total = total.reshape(models, -1)
    return total[:, 0], total[:, 1 : 1 + width], total[:, 1 + width :].reshape(models, width, width)


def fit_all(rows: DataFrame, inputs: Sequence[str], used: np.ndarray) -> np.ndarray:
    """Weights of one model per row of ``used``, which tells the inputs it has; the intercept comes first.

    Each minimises the summed log loss plus half the squared weights, intercept
    excepted, by Newton steps; a step that makes a model worse is halved.
    """
    free = np.column_stack([np.ones(len(used), bool), used])
    penalty = np.r_[0.0, np.ones(len(inputs))]

    def measured(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        loss, slopes, curves = summed(rows, inputs, weights)
        return loss + (penalty * weights**2).sum(axis=1) / 2, (slopes + penalty * weights) * free, curves + np.diag(penalty)

    def newton(slopes: np.ndarray, curves: np.ndarray) -> np.ndarray:
        both = free[:, :, None] & free[:, None, :]
        return np.linalg.solve(np.where(both, curves, np.eye(free.shape[1])), slopes[:, :, None])[:, :, 0]

    weights = np.zeros(free.shape)
    loss, slopes, curves = measured(weights)
    step = newton(slopes, curves)
    for _ in range(PASSES):
        if np.abs(step).max() < 1e-10:
            break
        tried = weights - step
        new_loss, new_slopes, new_curves = measured(tried)
        better = new_loss <= loss + 1e-12 * np.abs(loss)
        weights[better], loss[better], slopes[better], curves[better] = tried[better], new_loss[better], new_slopes[better], new_curves[better]
        step = np.where(better[:, None], newton(slopes, curves), step / 2)
    return weights


def scored_by(inputs: Sequence[str], weights: np.ndarray) -> Callable[[DataFrame], DataFrame]:
    """Every row's label and probability under each model, which is named by its number."""
    inputs = list(inputs)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.iloc[start : start + SLICE]
                p = 1 / (1 + np.exp(-np.clip(scores(with_ones(part, inputs), weights), -700, 700)))
                labels = np.repeat(part["label"].to_numpy(float), len(weights))
                yield pd.DataFrame({"model": np.tile(np.arange(len(weights)), len(part)), "label": labels, "p": p.ravel()})

    return lambda rows: rows.select("label", *inputs).mapInPandas(score, "model int, label double, p double")


def search_inputs(attempts: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One row per combination of ``inputs``: how well its model ranks and predicts the season after training.

    The best has the smallest log loss, to six decimals; then fewer inputs and the
    smaller text win. It alone is tested on the season after. ``attempts`` has
    season, label and inputs, none of them null. Without both labels in the
    training seasons there are no models and all measures are null.
    """
    sets = [c for size in range(1, len(inputs) + 1) for c in combinations(inputs, size)]
    names = [",".join(c) for c in sets]
    measures, best, tested = {}, None, None
    with persisted(attempts.select("season", "label", *(F.col(c).cast("double").alias(c) for c in inputs))) as rows:
        train = rows.where(F.col("season").between(*TRAIN))
        found = train.agg(
            F.count_distinct("label"), *(F.avg(c) for c in inputs), *(F.stddev_pop(c) for c in inputs)
        ).first()
        if found[0] == 2:
            means, deviations = found[1 : 1 + len(inputs)], found[1 + len(inputs) :]
            constant = [d <= 1e-12 * abs(m) for m, d in zip(means, deviations)]
            scaled = rows.withColumns(
                {c: F.lit(0.0) if same else (F.col(c) - m) / d for c, m, d, same in zip(inputs, means, deviations, constant)}
            )
            used = np.array([[c in chosen for c in inputs] for chosen in sets])
            weights = fit_all(scaled.where(F.col("season").between(*TRAIN)), inputs, used)
            compared = scored_by(inputs, weights)(scaled.where(F.col("season").between(*COMPARE)))
            measures = {r["model"]: r for r in score_metrics_by(compared, ["model"], "label", "p").collect()}
        if measures:
            best = min(measures, key=lambda i: (round(measures[i]["log_loss"], 6), len(sets[i]), names[i]))
            final = scored_by(inputs, weights[[best]])(scaled.where(F.col("season").between(*TEST)))
            tested = score_metrics_by(final, ["model"], "label", "p").first()
    table = []
    for i, name in enumerate(names):
        own, last = measures.get(i), tested if i == best else None
        table.append((name, len(sets[i]), own and own["auc"], own and own["log_loss"], i == best, last and last["auc"], last and last["log_loss"]))
    return attempts.sparkSession.createDataFrame(table, SEARCH_SCHEMA)


def fourth_down_input_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare conversion models on every combination of the pre-snap inputs."""
    attempts = complete(attach_matchup_strength(fourth_down_attempts(read_table(spark, base_dir, "plays"))))
    return search_inputs(attempts.where(F.col(LABEL).isin(0, 1)).withColumn("label", F.col(LABEL).cast("double")))
