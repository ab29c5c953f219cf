"""How pitchers hold up: fastball speed lost during an outing, and results against expectation.

An outing is one pitcher's pitches in one game, a few dozen rows whatever the
size of the table. Each outing is summed up in one row before anything is
gathered per pitcher, so a pitcher with many games costs one row a game.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.models import persisted
from fieldbook.plans.pitching import consecutive_seasons, qualified, regular_season
from fieldbook.sources.tables import read_table

FASTBALLS = ("FF", "SI", "FC")
OUTING = ("game_year", "game_pk", "pitcher")
RESULTS = ("k_percent", "bb_percent", "p_era", "p_opp_batting_avg", "whiff_percent", "hard_hit_percent")
SURPRISES_SCHEMA = (
    "player_id bigint, metric string, expected double, actual double, surprise double, typical_error double, notable boolean"
)


def speed_fade(pitches: DataFrame) -> DataFrame:
    """Fastballs per pitcher and season: number, mean speed, and the speed change per pitch thrown.

    The change is one slope for all of a pitcher's outings in the season, each
    with its own level: the covariance of pitch number and speed inside the
    outings over the variance of the pitch number there. It is null if no
    outing has two fastballs.
    """
    thrown = Window.partitionBy(*OUTING).orderBy("at_bat_number", "pitch_number", "pitch_uid")
    numbered = pitches.select(*OUTING, "pitch_type", "release_speed", F.row_number().over(thrown).cast("double").alias("number"))
    outings = (
        numbered.where(F.col("pitch_type").isin(*FASTBALLS) & F.col("release_speed").isNotNull())
        .groupBy(*OUTING)
        .agg(
            F.count("*").alias("n"),
            F.sum("release_speed").alias("speeds"),
            (F.covar_pop("number", "release_speed") * F.count("*")).alias("joint"),
            (F.var_pop("number") * F.count("*")).alias("spread"),
        )
    )
    return outings.groupBy("pitcher", "game_year").agg(
        F.count("*").alias("n_outings"),
        F.sum("n").alias("n_fastballs"),
        (F.sum("speeds") / F.sum("n")).alias("mean_speed"),
        F.try_divide(F.sum("joint"), F.sum("spread")).alias("fade"),
    )


def ridge_weights(pairs: DataFrame, inputs: list[str], targets: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(means, deviations, intercepts, weights) of ridge regressions on standardised inputs, one row of weights per target.

    Each minimises the squared errors plus the squared weights, intercept
    excepted. One aggregation gives all covariances; what comes back is as wide
    as the columns, not as long as the table. ``pairs`` must have rows.
    """
    columns = [*inputs, *targets]
    moments = [F.count("*"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in inputs)]
    found = pairs.agg(*moments, *(F.covar_pop(a, b) for a in inputs for b in columns)).first()
    n, k, width = found[0], len(inputs), len(columns)
    means, deviations = np.array(found[1 : 1 + width]), np.array(found[1 + width : 1 + width + k])
    deviations[deviations <= 1e-12 * np.abs(means[:k])] = 0.0
    scale = np.divide(1.0, deviations, out=np.zeros(k), where=deviations > 0)
    joint = n * np.array(found[1 + width + k :]).reshape(k, width) * scale[:, None]
    weights = np.linalg.solve(joint[:, :k] * scale + np.eye(k), joint[:, k:]).T
    return means[:k], scale, means[k:], weights


def season_surprises(seasons: DataFrame, year: int = 2023) -> DataFrame:
    """Results of ``year`` against what the season before led one to expect, per pitcher and measure.

    What to expect is learned from the pairs of seasons that end the year
    before, so results of ``year`` change no expectation. A surprise of over
    twice the typical error of those pairs is notable.
    """
    before = [f"_prev_{c}" for c in RESULTS]
    pairs = consecutive_seasons(qualified(seasons), list(RESULTS)).dropna(subset=[*RESULTS, *before])
    with persisted(pairs.where(F.col("year").isin(year - 1, year)).select("player_id", "year", *RESULTS, *before)) as pairs:
        known = pairs.where(F.col("year") == year - 1)
        if known.isEmpty():
            return seasons.sparkSession.createDataFrame([], SURPRISES_SCHEMA)
        means, scale, levels, weights = ridge_weights(known, before, list(RESULTS))
        expected = {}
        for metric, level, row in zip(RESULTS, levels, weights):
            expected[metric] = F.lit(float(level))
            for column, mean, factor, weight in zip(before, means, scale, row):
                expected[metric] += (F.col(column) - float(mean)) * float(factor * weight)
        errors = known.agg(*(F.sqrt(F.avg((F.col(m) - expected[m]) ** 2)) for m in RESULTS)).first()
    rows = [
        F.struct(F.lit(m).alias("metric"), expected[m].alias("expected"), F.col(m).alias("actual"), F.lit(float(e)).alias("typical_error"))
        for m, e in zip(RESULTS, errors)
    ]
    surprise = F.col("actual") - F.col("expected")
    return (
        pairs.where(F.col("year") == year)
        .select("player_id", F.inline(F.array(*rows)))
        .select("player_id", "metric", "expected", "actual", surprise.alias("surprise"), "typical_error",
                (F.abs(surprise) > 2 * F.col("typical_error")).alias("notable"))
    )


def outing_speed_fade(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every pitcher's fastball slows down during an outing, season by season."""
    return speed_fade(regular_season(read_table(spark, base_dir, "pitch_events")))


def pitch_clock_surprises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pitcher's first season under the pitch clock against what was to be expected before it."""
    return season_surprises(read_table(spark, base_dir, "pitcher_seasons"))


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------

OUTING_SPEED_FADE_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_year, game_pk, pitcher
               ORDER BY at_bat_number NULLS FIRST, pitch_number NULLS FIRST, pitch_uid NULLS FIRST) AS number
    FROM pitch_events WHERE game_type = 'R'),
fast AS (SELECT *, number - avg(number) OVER o AS x, release_speed - avg(release_speed) OVER o AS y FROM numbered
         WHERE pitch_type IN ('FF', 'SI', 'FC') AND release_speed IS NOT NULL
         WINDOW o AS (PARTITION BY game_year, game_pk, pitcher))
SELECT pitcher, game_year, count(DISTINCT coalesce(game_pk, -1)) AS n_outings, count(*) AS n_fastballs,
       avg(release_speed) AS mean_speed, CASE WHEN sum(x * x) > 0 THEN sum(x * y) / sum(x * x) END AS fade
FROM fast GROUP BY pitcher, game_year
"""
