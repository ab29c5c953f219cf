"""Fourth-down decisions from play-by-play: what teams did, how often they
converted, and each team's form coming into a game.

Every job starts from the *current* plays: deliveries are re-sent and
corrected, so per (game_id, play_id) only the rows with the latest
``updated_at`` count, and exact re-deliveries count once (see
``latest_rows``: no step gathers one play's deliveries in one task); the
fourth-down filters and everything after them work on a small slice of the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.codes import attempt_result, fourth_down_decision
from fieldbook.functions.measures import ratio
from fieldbook.operators.dedup import latest_rows
from fieldbook.operators.metrics import (
    calibration_table,
    classification_report,
    confusion_by,
    score_metrics_by,
    scored_rows,
    threshold_call,
)
from fieldbook.sources.tables import read_table

PLAY_KEYS = ("game_id", "play_id")
ATTEMPT_PLAY_TYPES = ("pass", "run")
GO_THRESHOLD = 0.55


def current_plays(plays: DataFrame) -> DataFrame:
    """Latest delivery of every play (null stamps earliest); exact copies once."""
    return latest_rows(plays, PLAY_KEYS, "updated_at")


def fourth_downs(plays: DataFrame) -> DataFrame:
    return current_plays(plays).where(F.col("down") == 4)


def fourth_down_attempts(plays: DataFrame) -> DataFrame:
    """Current fourth downs on which the offence ran a play (pass or run)."""
    return fourth_downs(plays).where(F.col("play_type").isin(*ATTEMPT_PLAY_TYPES))


def decision_counts(fourth: DataFrame) -> DataFrame:
    """Decisions per season in three overlapping situations, in one pass."""
    situations = [
        ("all", F.lit(True)),
        ("plus_territory", F.col("yardline_100") <= 60),
        ("late_game", (F.col("qtr") <= 4) & (F.col("game_seconds_remaining") < 120)),
    ]
    tagged = fourth.select(
        "season",
        fourth_down_decision("play_type").alias("decision"),
        F.explode(F.array(*[F.when(pred, F.lit(name)) for name, pred in situations])).alias("situation"),
    ).where(F.col("situation").isNotNull())
    return tagged.groupBy("situation", "season", "decision").agg(F.count(F.lit(1)).alias("plays"))


def attempt_results(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("season", attempt_result("fourth_down_converted").alias("result")).agg(
        F.count(F.lit(1)).alias("attempts")
    )


def conversion_rates(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("season").agg(
        F.count(F.lit(1)).alias("plays_ran"),
        ratio(F.sum("fourth_down_converted"), F.count(F.lit(1))).alias("conversion_rate"),
    ).select("season", F.col("plays_ran"), F.coalesce("conversion_rate", F.lit(0.0)).alias("conversion_rate"))


def team_game_form(attempts: DataFrame) -> DataFrame:
    """Per side, season, game and team: mean attempt EPA in the game, and the
    unweighted mean of the team's earlier game means that season.

    Games of a team are ordered by game_id, which sorts in time order within a
    season. The window is partitioned by (side, team, season), so each window
    partition holds one team-season: a few dozen rows whatever the data size.
    """
    sides = F.array(
        F.struct(F.lit("offense").alias("side"), F.col("posteam").alias("team")),
        F.struct(F.lit("defense").alias("side"), F.col("defteam").alias("team")),
    )
    per_game = (
        attempts.where(F.col("epa").isNotNull())
        .select("season", "game_id", "epa", F.explode(sides).alias("s"))
        .groupBy(F.col("s.side").alias("side"), "season", "game_id", F.col("s.team").alias("team"))
        .agg(F.avg("epa").alias("game_epa"))
    )
    earlier = (
        Window.partitionBy("side", "team", "season")
        .orderBy("game_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_game.withColumn("prior_epa", F.avg("game_epa").over(earlier)).select(
        "side", "season", "game_id", "team", "game_epa", "prior_epa"
    )


def strength_before(fourth: DataFrame) -> DataFrame:
    """Every fourth down with ``matchup_strength`` from the teams' earlier games that season.

    Kicks count too: a team that only kicked in a game still brings its form to
    it. ``fourth`` holds current fourth downs, the attempts among them. Each
    window partition is one team-season.
    """
    attempt_epa = F.when(F.col("play_type").isin(*ATTEMPT_PLAY_TYPES), F.col("epa"))
    earlier = Window.partitionBy("season", "team").orderBy("game_id").rowsBetween(Window.unboundedPreceding, -1)
    for team, form in (("posteam", "offense_form"), ("defteam", "defense_form")):
        games = fourth.groupBy("season", F.col(team).alias("team"), "game_id").agg(F.avg(attempt_epa).alias("game_epa"))
        games = games.select("season", "team", "game_id", F.coalesce(F.avg("game_epa").over(earlier), F.lit(0.0)).alias(form))
        same = (fourth["season"] == games["season"]) & (fourth["game_id"] == games["game_id"])
        fourth = fourth.join(games, same & fourth[team].eqNullSafe(games["team"])).select(fourth["*"], games[form])
    return fourth.withColumn("matchup_strength", F.col("offense_form") + F.col("defense_form"))


def attach_matchup_strength(attempts: DataFrame) -> DataFrame:
    """Every attempt with its offence's and defence's pre-game form, summed.

    The form table has one row per team game, far smaller than the plays;
    both lookups are left joins on (season, game_id, team) with null teams
    matching each other, and a missing form counts as 0.
    """
    form = team_game_form(attempts)

    def side_form(side: str, team_col: str, name: str) -> DataFrame:
        return form.where(F.col("side") == side).select(
            F.col("season").alias(f"_{name}_season"),
            F.col("game_id").alias(f"_{name}_game"),
            F.col("team").alias(f"_{name}_team"),
            F.col("prior_epa").alias(name),
        )

    off = side_form("offense", "posteam", "offense_form")
    dfn = side_form("defense", "defteam", "defense_form")
    a = attempts.select(
        "game_id", "play_id", "season", "posteam", "defteam", "fourth_down_converted",
        "yardline_100", "ydstogo", "goal_to_go", "score_differential", "half_seconds_remaining", "td_prob",
    )
    joined = a.join(
        off,
        (a.season == off._offense_form_season)
        & (a.game_id == off._offense_form_game)
        & a.posteam.eqNullSafe(off._offense_form_team),
        "left",
    ).join(
        dfn,
        (a.season == dfn._defense_form_season)
        & (a.game_id == dfn._defense_form_game)
        & a.defteam.eqNullSafe(dfn._defense_form_team),
        "left",
    )
    return joined.select(
        *a.columns,
        F.coalesce("offense_form", F.lit(0.0)).alias("offense_form"),
        F.coalesce("defense_form", F.lit(0.0)).alias("defense_form"),
    ).withColumn("matchup_strength", F.col("offense_form") + F.col("defense_form"))


MATCHUP_COLUMNS = (
    "game_id", "play_id", "season", "posteam", "defteam", "fourth_down_converted",
    "offense_form", "defense_form", "matchup_strength",
)


def season_strength(matchups: DataFrame) -> DataFrame:
    return matchups.groupBy("season").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(ratio(F.sum("fourth_down_converted"), F.count(F.lit(1))), F.lit(0.0)).alias("conversion_rate"),
        F.avg("matchup_strength").alias("mean_matchup_strength"),
    )


def season_split(season: str = "season", last_train: int = 2023, validation: int = 2024, test: int = 2025):
    s = F.col(season)
    return F.when(s <= last_train, "train").when(s == validation, "validation").when(s == test, "test")


# --- jobs over a folder of tables -------------------------------------------------------------


def _plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "plays")


def fourth_down_decision_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourth-down decisions per season: all, in plus territory, and late in the game."""
    return decision_counts(fourth_downs(_plays(spark, base_dir)))


def fourth_down_attempt_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourth-down attempts per season by result."""
    return attempt_results(fourth_down_attempts(_plays(spark, base_dir)))


def fourth_down_conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourth-down attempts per season and the share converted."""
    return conversion_rates(fourth_down_attempts(_plays(spark, base_dir)))


def team_game_fourth_down_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team game: mean attempt EPA and the mean over the team's earlier games that season."""
    return team_game_form(fourth_down_attempts(_plays(spark, base_dir)))


def fourth_down_matchup_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fourth-down attempt with offence form + defence form as matchup strength."""
    return attach_matchup_strength(fourth_down_attempts(_plays(spark, base_dir))).select(*MATCHUP_COLUMNS)


def fourth_down_season_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: attempts, conversion rate and mean pre-game matchup strength."""
    return season_strength(attach_matchup_strength(fourth_down_attempts(_plays(spark, base_dir))))


def season_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts tagged train (to 2023), validation (2024) or test (2025)."""
    a = fourth_down_attempts(_plays(spark, base_dir))
    return a.select("game_id", "play_id", "season", season_split().alias("split"))


def _td_prob_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_rows(fourth_down_attempts(_plays(spark, base_dir)), "fourth_down_converted", "td_prob")


def td_prob_score_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: AUC, log loss and Brier score of td_prob as a conversion score."""
    return score_metrics_by(_td_prob_rows(spark, base_dir), ["season"], "fourth_down_converted", "td_prob")


def td_prob_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: confusion counts of the td_prob > 0.55 go-for-it call."""
    rows = _td_prob_rows(spark, base_dir).withColumn("_pred", threshold_call("td_prob", GO_THRESHOLD))
    return confusion_by(rows, ["season"], "fourth_down_converted", "_pred")


def td_prob_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the td_prob > 0.55 call, all seasons together."""
    rows = _td_prob_rows(spark, base_dir).withColumn("_pred", threshold_call("td_prob", GO_THRESHOLD))
    return classification_report(rows, "fourth_down_converted", "_pred")


def td_prob_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration of td_prob against conversion in right-closed bins from 0.5 to 1."""
    return calibration_table(_td_prob_rows(spark, base_dir), "fourth_down_converted", "td_prob")


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------

CURRENT_PLAYS_SQL = """
SELECT DISTINCT * EXCLUDE (_latest) FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY game_id, play_id) AS _latest FROM plays)
WHERE updated_at IS NOT DISTINCT FROM _latest
"""

_ATTEMPTS = f"(SELECT * FROM ({CURRENT_PLAYS_SQL}) WHERE down = 4 AND play_type IN ('pass', 'run'))"

FOURTH_DOWN_DECISION_COUNTS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN play_type = 'punt' THEN 'PUNT' WHEN play_type = 'field_goal' THEN 'FIELD GOAL'
                 WHEN play_type IN ('pass', 'run') THEN 'PLAY RAN'
                 WHEN play_type IS NULL OR play_type IN ('qb_kneel', 'no_play') THEN 'OTHER' END AS decision
  FROM ({CURRENT_PLAYS_SQL}) WHERE down = 4)
SELECT 'all' AS situation, season, decision, count(*) AS plays FROM f GROUP BY ALL
UNION ALL
SELECT 'plus_territory', season, decision, count(*) FROM f WHERE yardline_100 <= 60 GROUP BY ALL
UNION ALL
SELECT 'late_game', season, decision, count(*) FROM f WHERE qtr <= 4 AND game_seconds_remaining < 120 GROUP BY ALL
"""

FOURTH_DOWN_ATTEMPT_RESULTS_SQL = f"""
SELECT season, CASE WHEN fourth_down_converted = 1 THEN 'Converted'
                    WHEN fourth_down_converted = 0 THEN 'Turnover on Downs' END AS result,
       count(*) AS attempts
FROM {_ATTEMPTS} GROUP BY ALL
"""

FOURTH_DOWN_CONVERSION_RATE_SQL = f"""
SELECT season, count(*) AS plays_ran, coalesce(sum(fourth_down_converted), 0)::DOUBLE / count(*) AS conversion_rate
FROM {_ATTEMPTS} GROUP BY season
"""

TEAM_GAME_FOURTH_DOWN_FORM_SQL = f"""
WITH a AS (SELECT * FROM {_ATTEMPTS} WHERE epa IS NOT NULL),
g AS (
  SELECT 'offense' AS side, season, game_id, posteam AS team, avg(epa) AS game_epa FROM a GROUP BY ALL
  UNION ALL
  SELECT 'defense', season, game_id, defteam, avg(epa) FROM a GROUP BY ALL)
SELECT side, season, game_id, team, game_epa,
       avg(game_epa) OVER (PARTITION BY side, team, season ORDER BY game_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_epa
FROM g
"""

FOURTH_DOWN_MATCHUP_STRENGTH_SQL = f"""
WITH form AS ({TEAM_GAME_FOURTH_DOWN_FORM_SQL}),
m AS (
  SELECT a.game_id, a.play_id, a.season, a.posteam, a.defteam, a.fourth_down_converted,
         coalesce(o.prior_epa, 0) AS offense_form, coalesce(d.prior_epa, 0) AS defense_form
  FROM {_ATTEMPTS} a
  LEFT JOIN form o ON o.side = 'offense' AND o.season = a.season AND o.game_id = a.game_id
                   AND o.team IS NOT DISTINCT FROM a.posteam
  LEFT JOIN form d ON d.side = 'defense' AND d.season = a.season AND d.game_id = a.game_id
                   AND d.team IS NOT DISTINCT FROM a.defteam)
SELECT *, offense_form + defense_form AS matchup_strength FROM m
"""

FOURTH_DOWN_SEASON_STRENGTH_SQL = f"""
SELECT season, count(*) AS attempts,
       coalesce(sum(fourth_down_converted), 0)::DOUBLE / count(*) AS conversion_rate,
       avg(matchup_strength) AS mean_matchup_strength
FROM ({FOURTH_DOWN_MATCHUP_STRENGTH_SQL}) GROUP BY season
"""

SEASON_HOLDOUT_SPLIT_SQL = f"""
SELECT game_id, play_id, season,
       CASE WHEN season <= 2023 THEN 'train' WHEN season = 2024 THEN 'validation'
            WHEN season = 2025 THEN 'test' END AS split
FROM {_ATTEMPTS}
"""

_TD_ROWS = f"(SELECT season, fourth_down_converted AS y, td_prob AS p FROM {_ATTEMPTS} WHERE fourth_down_converted IN (0, 1) AND td_prob IS NOT NULL)"

TD_PROB_SCORE_METRICS_SQL = f"""
WITH r AS {_TD_ROWS},
s AS (SELECT season, p, sum(y) AS pos, sum(1 - y) AS neg FROM r GROUP BY season, p),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY season ORDER BY p
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower FROM s),
auc AS (SELECT season, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                  THEN sum(pos * (lower + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
        FROM c GROUP BY season),
m AS (SELECT season, count(*) AS n_rows,
             avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
                   + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
             avg((p - y) * (p - y)) AS brier
      FROM r GROUP BY season)
SELECT m.season, n_rows, auc, log_loss, brier FROM m JOIN auc USING (season)
"""

TD_PROB_CONFUSION_SQL = f"""
WITH r AS (SELECT season, y AS actual, (p > 0.55)::INT AS predicted FROM {_TD_ROWS}),
grid AS (SELECT DISTINCT season, a.actual, b.predicted FROM r, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT g.season, g.actual, g.predicted, count(r.season) AS n
FROM grid g LEFT JOIN r USING (season, actual, predicted)
GROUP BY ALL
"""

TD_PROB_CLASSIFICATION_REPORT_SQL = f"""
WITH r AS (SELECT y, (p > 0.55)::INT AS pr FROM {_TD_ROWS}),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND pr = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pr = 1) AS fp,
             count(*) FILTER (WHERE y = 0 AND pr = 0) AS tn, count(*) FILTER (WHERE y = 1 AND pr = 0) AS fn,
             count(*) AS n FROM r),
k AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM k)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM f
"""

TD_PROB_CALIBRATION_SQL = f"""
SELECT CASE WHEN p >= 0.5 AND p <= 0.6 THEN '[0.5,0.6]' WHEN p > 0.6 AND p <= 0.7 THEN '(0.6,0.7]'
            WHEN p > 0.7 AND p <= 0.8 THEN '(0.7,0.8]' WHEN p > 0.8 AND p <= 0.9 THEN '(0.8,0.9]'
            WHEN p > 0.9 AND p <= 1 THEN '(0.9,1]' END AS bin,
       count(*) AS n, avg(p) AS mean_score, avg(y) AS mean_outcome
FROM {_TD_ROWS} GROUP BY bin
"""
