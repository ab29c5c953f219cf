"""Stolen-base probability: boosted trees over linked attempts, and matchup scoring.

The model pipeline carries its own encoder: a SQL stage that turns the
attempt columns into the sixteen inputs (one indicator per category level,
numbers as they are) with missing values set to 0 beside a 0/1 "missing"
flag per input, then the vector assembler, then the boosted trees. Saving
the pipeline saves the level lists and input order with the trees, so
matchup rows are encoded exactly like the training rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.boosting import DEPTH, BoostedTrees, BoostedTreesModel
from fieldbook.operators.metrics import calibration_bin
from fieldbook.operators.models import (
    assembler,
    class_probability,
    input_signature,
    persisted,
    saved_pipeline,
    stratified_fold,
)
from fieldbook.plans.steals import (
    CATEGORY_LEVELS,
    FEATURE_LAYOUT,
    catcher_profiles,
    expand_matchups,
    feature_names,
    linked_attempts,
    matchup_profile_expansion,
    profiles,
)
from fieldbook.sources.tables import read_table, table_path

SEED = 2023
ROUNDS = 300
PATIENCE = 20
HOLDOUT_FOLDS = 5  # one fold of five, about 20%, is held out

# Matchup measures under the names of the attempt columns the model reads.
MATCHUP_TO_ATTEMPT = {
    "avg_speed": "release_speed",
    "avg_extension": "release_extension",
    "avg_flight_time": "flight_time",
    "avg_throw_speed": "throw_speed",
    "avg_exchange": "exchange",
    "avg_lead_gained": "lead_distance_gained",
    "avg_first_move": "pitcher_first_move",
    "avg_at_release": "at_pitch_release",
}
RUNNER_INPUTS = ("lead_distance_gained", "pitcher_first_move", "at_pitch_release")


def encoder_statement(levels: dict[str, tuple[str, ...]] = CATEGORY_LEVELS) -> str:
    """SQL of the encoding stage: ``x_<input>`` with nulls as 0 and ``x_<input>_missing`` flags."""
    exprs = []
    for col in FEATURE_LAYOUT:
        if col in levels:
            for lvl in levels[col]:
                exprs.append(f"CASE WHEN {col} = '{lvl}' THEN 1.0 ELSE 0.0 END AS x_{col}_{lvl}")
                exprs.append(f"CASE WHEN {col} IS NULL THEN 1.0 ELSE 0.0 END AS x_{col}_{lvl}_missing")
        else:
            exprs.append(f"CASE WHEN isnan({col}) THEN 0.0 ELSE coalesce(CAST({col} AS DOUBLE), 0.0) END AS x_{col}")
            exprs.append(f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 1.0 ELSE 0.0 END AS x_{col}_missing")
    return f"SELECT *, {', '.join(exprs)} FROM __THIS__"


def model_inputs() -> list[str]:
    names = []
    for n in feature_names():
        names.extend([f"x_{n}", f"x_{n}_missing"])
    return names


def boosted(rounds: int = ROUNDS, seed: int = SEED) -> BoostedTrees:
    """Logistic loss, depth 3, learning rate 0.05, 80% of rows and of inputs per tree."""
    return BoostedTrees(rounds, rate=0.05, share=0.8, seed=seed)


def stages(rounds: int = ROUNDS) -> list:
    return [SQLTransformer(statement=encoder_statement()), assembler(model_inputs()), boosted(rounds)]


def training_rows(linked: DataFrame) -> DataFrame:
    return linked.withColumn("label", F.col("stole").cast("double"))


def steal_pipeline(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The saved pipeline trained on all linked attempts of ``base_dir``."""
    paths = [table_path(base_dir, t) for t in ("steal_pitches", "throw_tracks", "lead_tracks")]
    return saved_pipeline(
        spark,
        "steal-boosted",
        input_signature(spark, paths),
        train=lambda: training_rows(linked_attempts(spark, base_dir)),
        stages=stages,
    )


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p_stole", class_probability())


def best_round(losses: list[float], patience: int = PATIENCE) -> int:
    """Round (1-based) with the lowest loss, stopping once ``patience`` rounds bring no improvement."""
    best, best_i = float("inf"), 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def holdout_calibration(
    linked: DataFrame, rounds: int = ROUNDS, patience: int = PATIENCE, first_budget: int = 50
) -> DataFrame:
    """Brier score and calibration bins on a stratified 20% holdout, with early stopping.

    Boosting is traced on the holdout (log loss after every round) until
    ``patience`` rounds bring no improvement, or ``rounds`` are reached; the
    model is then cut after its best round. A shorter boosting run is the
    start of a longer one: the trace is grown in doubling budgets (from
    ``first_budget``) and stops as soon as it shows the stopping point.
    """
    rows = stratified_fold("stole", ["steal_pitch_id"], HOLDOUT_FOLDS, SEED)(training_rows(linked))
    with persisted(rows) as rows:
        train, test = rows.where(F.col("_fold") != 0), rows.where(F.col("_fold") == 0)
        budget = min(first_budget, rounds)
        while True:
            full = Pipeline(stages=stages(budget)).fit(train)
            prepared = PipelineModel(stages=full.stages[:-1]).transform(test)
            losses = full.stages[-1].losses(prepared)
            k = best_round(losses, patience)
            if len(losses) - k >= patience or budget >= rounds:
                break
            budget = min(rounds, 2 * budget)
        model = PipelineModel(stages=[*full.stages[:-1], full.stages[-1].first(k)])
        scored = score(model, test).select("label", "p_stole", calibration_bin("p_stole").alias("bin"))
        err = (F.col("p_stole") - F.col("label")) ** 2
        bins = scored.groupBy("bin").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("p_stole").alias("mean_pred"),
            F.avg("label").alias("mean_outcome"),
            F.sum(err).alias("_sq"),
        ).collect()
    # One row per calibration bin (at most six): the Brier score is their pooled squared error.
    brier = sum(b["_sq"] for b in bins) / sum(b["n"] for b in bins)
    table = [(b["bin"], b["n"], b["mean_pred"], b["mean_outcome"], brier, k) for b in bins]
    return linked.sparkSession.createDataFrame(
        table, "bin string, n bigint, mean_pred double, mean_outcome double, brier double, best_round int"
    )


def matchup_probabilities(model: PipelineModel, expanded: DataFrame) -> DataFrame:
    """p_stole per request and pitch class, and the usage-weighted overall probability."""
    rows = expanded.withColumnsRenamed(MATCHUP_TO_ATTEMPT)
    scored = score(model, rows)
    overall = F.sum(F.col("usage") * F.col("p_stole")).over(Window.partitionBy("request_id"))
    return scored.select("request_id", "pitch_class", "usage", "p_stole", overall.alias("overall_p"))


def batteries(pitches: DataFrame, throws: DataFrame) -> DataFrame:
    """Every pitcher and catcher who worked together, if the catcher has measured throws."""
    catchers = throws.select("catcher_id", "catcher_full_name").distinct()
    measured = catcher_profiles(throws).select("catcher_full_name")
    pairs = pitches.select("player_name", "fielder_2").distinct().join(catchers, F.col("fielder_2") == F.col("catcher_id"))
    return pairs.join(measured, "catcher_full_name", "left_semi").select(
        F.col("player_name").alias("pitcher"), F.col("catcher_full_name").alias("catcher")
    ).distinct()


class Leaves(NamedTuple):
    """The leaves of boosted trees: what each adds to a row's margin, and the conditions on the way to it, one row per depth."""

    values: np.ndarray
    inputs: np.ndarray
    limits: np.ndarray
    below: np.ndarray

    def reached(self, rows: np.ndarray, known: np.ndarray) -> np.ndarray:
        """1.0 where a row meets all conditions of a leaf that ask for ``known`` inputs, else 0.0."""
        held = np.ones((len(rows), len(self.values)), bool)
        for inputs, limits, below in zip(self.inputs, self.limits, self.below):
            held &= ~known[inputs] | ((rows[:, inputs] <= limits) == below)
        return held.astype(float)


def tree_leaves(trees: BoostedTreesModel) -> Leaves:
    """The leaves of all trees."""
    inputs, limits, values = trees.trees()
    leaf = np.arange(2**DEPTH)
    nodes = [2**level - 1 + (leaf >> (DEPTH - level)) for level in range(DEPTH)]
    below = [np.tile(leaf >> (DEPTH - 1 - level) & 1 == 0, len(values)) for level in range(DEPTH)]
    return Leaves(values.ravel(), *(np.stack([part[:, at].ravel() for at in nodes]) for part in (inputs, limits)), np.stack(below))


def rank_targets(
    model: PipelineModel, pairs: DataFrame, measures: dict[str, DataFrame], top: int = 10, block_batteries: int = 1000, block_runners: int = 4000
) -> DataFrame:
    """The ``top`` runners most likely to steal second base on every battery.

    Every battery meets every runner, since the model mixes the measures of all
    three. A tree's leaf is reached if the battery meets its conditions on pitcher
    and catcher, and the runner those on runners. So both sides are looked up in the
    trees once, and a matrix product gives the margins of all their pairs. Blocks of
    batteries meet blocks of runners; only each battery's best of a block are kept.
    """
    spark = pairs.sparkSession
    encoder, leaves = PipelineModel(stages=model.stages[:-1]), tree_leaves(model.stages[-1])
    start = model.stages[-1].getOrDefault("start")
    of_runner = np.array([name.removeprefix("x_").removesuffix("_missing") in RUNNER_INPUTS for name in model_inputs()])

    def encoded(rows: DataFrame, *names: str) -> DataFrame:
        missing = {c: F.lit(None).cast("string" if c in CATEGORY_LEVELS else "double") for c in FEATURE_LAYOUT if c not in rows.columns}
        return encoder.transform(rows.withColumns(missing)).select(*names, vector_to_array("features").alias("inputs"))

    requests = pairs.select(
        F.struct("pitcher", "catcher").alias("request_id"), "pitcher", "catcher", F.lit(None).cast("string").alias("runner"), F.lit("2B").alias("target_base")
    )
    rows = expand_matchups(requests, measures["pitcher"], measures["catcher"], measures["runner"])
    batteries = encoded(rows.withColumnsRenamed(MATCHUP_TO_ATTEMPT), "request_id.*", "usage")
    names = measures["runner"].select("runner_full_name").distinct()
    at_second = measures["runner"].where("target_base = '2B'").drop("target_base").withColumnsRenamed(MATCHUP_TO_ATTEMPT)
    runners = encoded(names.join(at_second, "runner_full_name", "left"), F.col("runner_full_name").alias("runner"))

    blocks = {
        "_battery": max(spark.sparkContext.defaultParallelism, pairs.count() // block_batteries + 1),
        "_runner": names.count() // block_runners + 1,
    }

    def dealt(side: DataFrame, own: str, other: str, *keys: str) -> GroupedData:
        side = side.withColumn(own, F.pmod(F.xxhash64(*keys), F.lit(blocks[own])).cast("int"))
        side = side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))))
        # A stated number of partitions keeps Spark from merging the blocks, which are small but much work.
        return side.repartition(blocks["_battery"] * blocks["_runner"], "_battery", "_runner").groupBy("_battery", "_runner")

    def best(batteries: pd.DataFrame, runners: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["pitcher", "catcher", "runner", "p_steal"])]
        if len(batteries) and len(runners):
            runners = runners.sort_values("runner")
            name, reached = runners["runner"].to_numpy(), leaves.reached(np.stack(runners["inputs"]), of_runner).T
            number = batteries.groupby(["pitcher", "catcher"]).ngroup()
            for _, part in batteries.groupby(number // 50):
                part = part.sort_values(["pitcher", "catcher"])
                first = np.flatnonzero(~part.duplicated(["pitcher", "catcher"]))
                margin = leaves.reached(np.stack(part["inputs"]), ~of_runner) * leaves.values @ reached
                chance = np.add.reduceat(part["usage"].to_numpy()[:, None] / (1 + np.exp(-start - margin)), first, axis=0)
                order = np.argsort(-chance.round(6), axis=1, kind="stable")[:, :top]
                pair = part.iloc[np.repeat(first, order.shape[1])]
                found.append(
                    pd.DataFrame(
                        {
                            "pitcher": pair["pitcher"].to_numpy(), "catcher": pair["catcher"].to_numpy(),
                            "runner": name[order.ravel()], "p_steal": np.take_along_axis(chance, order, axis=1).ravel(),
                        }
                    )
                )
        return pd.concat(found[1:] or found, ignore_index=True)

    sides = dealt(batteries, "_battery", "_runner", "pitcher", "catcher").cogroup(dealt(runners, "_runner", "_battery", "runner"))
    chances = sides.applyInPandas(best, "pitcher string, catcher string, runner string, p_steal double").withColumn("p_steal", F.round("p_steal", 6))
    by_chance = Window.partitionBy("pitcher", "catcher").orderBy(F.desc("p_steal"), "runner")
    ranked = chances.withColumn("rank", F.row_number().over(by_chance))
    return ranked.where(F.col("rank") <= top).select("pitcher", "catcher", "rank", "runner", "p_steal")


# --- jobs ----------------------------------------------------------------------------------------


def steal_boosted_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every linked attempt scored by the saved steal model."""
    model = steal_pipeline(spark, base_dir)
    return score(model, linked_attempts(spark, base_dir)).select(
        "steal_pitch_id", F.col("stole").cast("double").alias("stole"), "p_stole"
    )


def steal_model_holdout_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_calibration(linked_attempts(spark, base_dir))


def matchup_steal_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return matchup_probabilities(steal_pipeline(spark, base_dir), matchup_profile_expansion(spark, base_dir))


def steal_target_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten runners most likely to steal second base on every pitcher and catcher who worked together."""
    pairs = batteries(read_table(spark, base_dir, "steal_pitches"), read_table(spark, base_dir, "throw_tracks"))
    return rank_targets(steal_pipeline(spark, base_dir), pairs, profiles(spark, base_dir))
