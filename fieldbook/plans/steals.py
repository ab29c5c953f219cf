"""Stolen bases: link three feeds into attempts, profile players, expand matchups.

The pitch feed, the catcher throw-down feed and the runner lead feed describe
the same steal attempts but share no id. They are linked on what they do
share (date, names, base, result), after dropping every row whose link key
repeats, because a repeated key cannot be matched to one attempt.

Profiles summarise each pitcher (per pitch class), catcher (per base) and
runner (per base); a matchup request is expanded into one row per pitch class
of its pitcher with the catcher's and runner's measures beside it.

Scale notes: every step is a grouped aggregation or an equi-join. The
profiles are one row per player and class or base, so AQE turns their joins
with the request table into broadcast joins once it has measured them; a
request table dominated by one pitcher is handled by AQE's skew-join split.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.codes import PITCH_CLASSES, pitch_class
from fieldbook.functions.measures import flight_time, to_number, us_date
from fieldbook.functions.names import abbreviated_name
from fieldbook.operators.dedup import keep_unique_keys
from fieldbook.session import work_folder
from fieldbook.sources.publish import publish_csv
from fieldbook.sources.tables import read_table

log = logging.getLogger(__name__)

STOLEN, CAUGHT = "SB", "CS"
NO_THROW = "No Throw"
UNTRACKED = "--"
REAL_THROWS = ("Ground", "On Fly")
QUALIFYING_2B_ATTEMPTS = 7

# Link key shared by the throw and lead feeds, and the key that must be unique
# in the pitch feed before it is joined to them.
TRACK_KEYS = ("game_date", "catcher_name", "pitcher_name", "fielder_name", "runner_name", "base", "result")
PITCH_KEYS = ("game_date", "pitcher_abbr", "fielder_2", "on_1b", "target_base", "sba_outcome")

LINKED_COLUMNS = (
    "steal_pitch_id",
    "game_date",
    "pitcher_abbr",
    "catcher_name",
    "runner_name",
    "p_throws",
    "release_speed",
    "release_extension",
    "flight_time",
    "pitch_class",
    "throw_speed",
    "exchange",
    "lead_distance_gained",
    "pitcher_first_move",
    "at_pitch_release",
    "target_base",
    "stole",
)

# Category levels of the model inputs, in the order their indicators appear.
CATEGORY_LEVELS = {
    "p_throws": ("L", "R"),
    "pitch_class": ("Break", "Fast", "Off", "Other"),
    "target_base": ("2B", "3B"),
}
# The sixteen model inputs in order: category names expand to one indicator per level.
FEATURE_LAYOUT = (
    "p_throws",
    "release_speed",
    "release_extension",
    "flight_time",
    "pitch_class",
    "throw_speed",
    "exchange",
    "lead_distance_gained",
    "pitcher_first_move",
    "at_pitch_release",
    "target_base",
)


def _counted(df: DataFrame, name: str, steps: dict[str, DataFrame] | None) -> DataFrame:
    """Remember ``df`` as the named linkage step, so its rows can be reported."""
    if steps is not None:
        steps[name] = df
    return df


def real_throw_rows(throws: DataFrame) -> DataFrame:
    """Throw records that were tracked: neither 'Untracked' nor without a throw_type."""
    return throws.where(F.col("throw_type") != "Untracked")


def lead_rows(leads: DataFrame) -> DataFrame:
    """Lead records with a measured lead, any result."""
    return leads.where(F.col("lead_distance_gained").isNotNull() & (F.col("lead_distance_gained") != UNTRACKED))


def lead_measures(leads: DataFrame) -> DataFrame:
    return leads.withColumns(
        {
            "lead_distance_gained": to_number("lead_distance_gained"),
            "pitcher_first_move": to_number("pitcher_first_move"),
            "at_pitch_release": to_number("at_pitch_release"),
        }
    )


def steal_outcome_leads(leads: DataFrame) -> DataFrame:
    """Measured SB/CS leads, with the '--' receiver spelled 'No Throw' as in the throw feed."""
    kept = lead_rows(leads).where(F.col("result").isin(STOLEN, CAUGHT))
    return kept.withColumn(
        "fielder_name", F.when(F.col("fielder_name") == UNTRACKED, F.lit(NO_THROW)).otherwise(F.col("fielder_name"))
    ).withColumnRenamed("target_base", "base")


def with_pitch_measures(pitches: DataFrame) -> DataFrame:
    return pitches.withColumns(
        {
            "flight_time": flight_time("release_speed", "release_extension"),
            "pitch_class": pitch_class("pitch_type"),
        }
    )


def link_attempts(
    pitches: DataFrame,
    throws: DataFrame,
    leads: DataFrame,
    counts: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per stolen-base attempt found in all three feeds.

    ``counts``, when given, receives the DataFrame of every step (after each
    filter, de-duplication and join) for ``report_counts``.
    """
    throws = _counted(real_throw_rows(throws), "throws_tracked", counts)
    throws = _counted(keep_unique_keys(throws, TRACK_KEYS), "throws_unique_key", counts)
    leads = _counted(steal_outcome_leads(leads), "leads_sb_cs_measured", counts)
    leads = _counted(keep_unique_keys(leads, TRACK_KEYS), "leads_unique_key", counts)
    lead_columns = ("runner_id", "lead_distance_gained", "pitcher_first_move", "at_pitch_release")
    same_keys = reduce(Column.__and__, (F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in TRACK_KEYS))
    tracks = throws.alias("a").join(lead_measures(leads).alias("b"), same_keys).select(
        *(f"a.{c}" for c in (*TRACK_KEYS, "catcher_id", "throw_speed", "exchange")), *(f"b.{c}" for c in lead_columns)
    )
    tracks = _counted(tracks, "throws_joined_leads", counts)

    pitches = pitches.withColumn("pitcher_abbr", abbreviated_name("player_name"))
    pitches = _counted(keep_unique_keys(pitches, PITCH_KEYS), "pitches_unique_key", counts)
    pitches = with_pitch_measures(pitches).withColumn(
        "_runner",
        F.when(F.col("target_base") == "2B", F.col("on_1b")).when(F.col("target_base") == "3B", F.col("on_2b")),
    )
    t = tracks.alias("t")
    p = pitches.alias("p")
    linked = p.join(
        t,
        (F.col("p.game_date") == us_date(F.col("t.game_date")))
        & (F.col("p.pitcher_abbr") == F.col("t.pitcher_name"))
        & (F.col("p.fielder_2") == F.col("t.catcher_id"))
        & (F.col("p.target_base") == F.col("t.base"))
        & (F.col("p.sba_outcome") == F.col("t.result"))
        & (F.col("p._runner") == F.col("t.runner_id")),
        "inner",
    ).select(
        "p.steal_pitch_id",
        "p.game_date",
        "p.pitcher_abbr",
        "t.catcher_name",
        "t.runner_name",
        "p.p_throws",
        "p.release_speed",
        "p.release_extension",
        "p.flight_time",
        "p.pitch_class",
        "t.throw_speed",
        "t.exchange",
        "t.lead_distance_gained",
        "t.pitcher_first_move",
        "t.at_pitch_release",
        "p.target_base",
        F.when(F.col("p.sba_outcome") == STOLEN, 1).otherwise(0).alias("stole"),
    )
    return _counted(linked, "attempts_linked", counts)


def report_counts(steps: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts per linkage step, in one Spark job, logged."""
    parts = [df.select(F.lit(name).alias("step"), F.lit(1).alias("one")) for name, df in steps.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {r["step"]: r["rows"] for r in union.groupBy("step").agg(F.count("one").alias("rows")).collect()}
    report = {name: int(found.get(name, 0)) for name in steps}
    for name, n in report.items():
        log.info("steal linkage %s: %d rows", name, n)
    return report


def indicator(col: str, level: str) -> Column:
    """1.0 when ``col`` equals ``level``, 0.0 otherwise, null when ``col`` is null."""
    return F.when(F.col(col).isNull(), F.lit(None).cast("double")).otherwise(
        F.when(F.col(col) == level, 1.0).otherwise(0.0)
    )


def feature_names(levels: dict[str, tuple[str, ...]] = CATEGORY_LEVELS) -> list[str]:
    names: list[str] = []
    for col in FEATURE_LAYOUT:
        if col in levels:
            names.extend(f"{col}_{lvl}" for lvl in levels[col])
        else:
            names.append(col)
    return names


def encode_features(levels: dict[str, tuple[str, ...]] = CATEGORY_LEVELS) -> Column:
    """The sixteen model inputs as one array<double>, in ``feature_names`` order."""
    values: list[Column] = []
    for col in FEATURE_LAYOUT:
        if col in levels:
            values.extend(indicator(col, lvl) for lvl in levels[col])
        else:
            values.append(F.col(col).cast("double"))
    return F.array(*values)


def training_matrix(linked: DataFrame, levels: dict[str, tuple[str, ...]] = CATEGORY_LEVELS) -> DataFrame:
    return linked.select(
        "steal_pitch_id",
        F.col("stole").cast("double").alias("stole"),
        encode_features(levels).alias("features"),
    )


# --- player profiles -----------------------------------------------------------------------------


def pitcher_profiles(pitches: DataFrame) -> DataFrame:
    """Per pitcher name and pitch class: pitches, mean speed, extension and flight time, hand."""
    return (
        with_pitch_measures(pitches)
        .groupBy("player_name", "pitch_class")
        .agg(
            F.count(F.lit(1)).alias("n_pitches"),
            F.avg("release_speed").alias("avg_speed"),
            F.avg("release_extension").alias("avg_extension"),
            F.avg("flight_time").alias("avg_flight_time"),
            F.mode("p_throws", True).alias("p_throws"),
        )
    )


def catcher_profiles(throws: DataFrame) -> DataFrame:
    """Per catcher and base, means over real (ground or fly) throws."""
    return (
        throws.where(F.col("throw_type").isin(*REAL_THROWS))
        .groupBy("catcher_full_name", "base")
        .agg(
            F.count(F.lit(1)).alias("n_throws"),
            F.avg("throw_speed").alias("avg_throw_speed"),
            F.avg("exchange").alias("avg_exchange"),
            F.avg("accuracy").alias("avg_accuracy"),
            F.avg("teamwork").alias("avg_teamwork"),
        )
    )


def runner_profiles(leads: DataFrame, min_2b_attempts: int = QUALIFYING_2B_ATTEMPTS) -> DataFrame:
    """Per runner and base, lead measures for runners with enough measured 2B attempts."""
    per_base = (
        lead_measures(lead_rows(leads))
        .groupBy("runner_full_name", "target_base")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.avg("lead_distance_gained").alias("avg_lead_gained"),
            F.avg("pitcher_first_move").alias("avg_first_move"),
            F.avg("at_pitch_release").alias("avg_at_release"),
        )
    )
    qualified = (
        per_base.where(F.col("target_base") == "2B")
        .where(F.col("n_attempts") >= min_2b_attempts)
        .select("runner_full_name")
    )
    return per_base.join(qualified, on="runner_full_name", how="left_semi")


def _base_or_2b(requests: DataFrame, profile: DataFrame, name_col: str, profile_name: str, profile_base: str,
                measures: list[str]) -> DataFrame:
    """Measures of the profile row for the request's base, else its 2B row, else null."""
    exact = profile.select(
        F.col(profile_name).alias("_name"), F.col(profile_base).alias("target_base"), F.lit(True).alias("_exact"),
        *[F.col(m).alias(f"_e_{m}") for m in measures],
    )
    second = profile.where(F.col(profile_base) == "2B").select(
        F.col(profile_name).alias("_name"), F.lit(True).alias("_second"), *[F.col(m).alias(f"_s_{m}") for m in measures]
    )
    joined = (
        requests.withColumn("_name", F.col(name_col))
        .join(exact, on=["_name", "target_base"], how="left")
        .join(second, on="_name", how="left")
    )
    picked = {
        m: F.when(F.col("_exact"), F.col(f"_e_{m}")).when(F.col("_second"), F.col(f"_s_{m}")) for m in measures
    }
    drop = ["_name", "_exact", "_second", *[f"_e_{m}" for m in measures], *[f"_s_{m}" for m in measures]]
    return joined.withColumns(picked).drop(*drop)


def expand_matchups(
    requests: DataFrame, pitchers: DataFrame, catchers: DataFrame, runners: DataFrame
) -> DataFrame:
    """One row per request and pitch class of its pitcher (Other excluded), with usage and measures."""
    classes = pitchers.where(F.col("pitch_class") != "Other")
    usage = classes.withColumn(
        "usage", F.col("n_pitches") / F.sum("n_pitches").over(Window.partitionBy("player_name"))
    )
    reqs = requests.select(
        "request_id", "pitcher", "catcher", "runner", F.upper(F.trim("target_base")).alias("target_base")
    )
    rows = reqs.join(
        usage.withColumnRenamed("player_name", "pitcher"), on="pitcher", how="inner"
    )
    rows = _base_or_2b(rows, catchers, "catcher", "catcher_full_name", "base", ["avg_throw_speed", "avg_exchange"])
    rows = _base_or_2b(
        rows, runners, "runner", "runner_full_name", "target_base",
        ["avg_lead_gained", "avg_first_move", "avg_at_release"],
    )
    return rows.select(*MATCHUP_COLUMNS)


MATCHUP_COLUMNS = (
    "request_id",
    "pitch_class",
    "usage",
    "p_throws",
    "avg_speed",
    "avg_extension",
    "avg_flight_time",
    "avg_throw_speed",
    "avg_exchange",
    "avg_lead_gained",
    "avg_first_move",
    "avg_at_release",
    "target_base",
)


# --- jobs ----------------------------------------------------------------------------------------


def _feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "steal_pitches"),
        read_table(spark, base_dir, "throw_tracks"),
        read_table(spark, base_dir, "lead_tracks"),
    )


def write_linked_attempts(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Link the feeds, write the attempts table to ``out_dir`` and report step counts."""
    steps: dict[str, DataFrame] = {}
    linked = link_attempts(*_feeds(spark, base_dir), counts=steps)
    linked.write.mode("errorifexists").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    report = report_counts({**{k: v for k, v in steps.items() if k != "attempts_linked"}, "attempts_linked": written})
    return written, report


def steal_attempt_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked steal attempts, written as a table in a fresh work folder and read back."""
    out = work_folder(spark, "steal-attempts")
    linked, _ = write_linked_attempts(spark, base_dir, f"{out}/attempts")
    return linked


def linked_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_attempts(*_feeds(spark, base_dir))


def steal_training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_matrix(linked_attempts(spark, base_dir))


def pitcher_pitch_class_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pitcher_profiles(read_table(spark, base_dir, "steal_pitches"))


def catcher_throw_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return catcher_profiles(read_table(spark, base_dir, "throw_tracks"))


def runner_lead_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner_profiles(read_table(spark, base_dir, "lead_tracks"))


def profiles(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "pitcher": pitcher_pitch_class_profiles(spark, base_dir),
        "catcher": catcher_throw_profiles(spark, base_dir),
        "runner": runner_lead_profiles(spark, base_dir),
    }


def export_profiles(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write each profile as a headered CSV folder under ``out_dir``; rows written per profile."""
    written = [(name, publish_csv(df, f"{out_dir}/{name}")) for name, df in profiles(spark, base_dir).items()]
    return spark.createDataFrame(written, "profile string, n_rows bigint")


def profile_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_profiles(spark, base_dir, f"{work_folder(spark, 'profiles')}/csv")


def matchup_profile_expansion(spark: SparkSession, base_dir: str) -> DataFrame:
    p = profiles(spark, base_dir)
    return expand_matchups(read_table(spark, base_dir, "matchup_requests"), p["pitcher"], p["catcher"], p["runner"])


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------

_CLASS = """CASE WHEN pitch_type IN ('FF', 'SI', 'FC') THEN 'Fast'
    WHEN pitch_type IN ('SL', 'ST', 'CU', 'KC', 'SV', 'SC') THEN 'Break'
    WHEN pitch_type IN ('CH', 'FS', 'FO') THEN 'Off' ELSE 'Other' END"""
_FLIGHT = "CASE WHEN release_speed <> 0 THEN (60.5 - release_extension) / (release_speed * 1.46667) END"
_KEYS = "game_date, catcher_name, pitcher_name, fielder_name, runner_name, base, result"

STEAL_ATTEMPT_LINKAGE_SQL = f"""
WITH th AS (SELECT * FROM throw_tracks WHERE throw_type <> 'Untracked'),
th1 AS (SELECT * FROM th QUALIFY count(*) OVER (PARTITION BY {_KEYS}) = 1),
ld AS (SELECT * REPLACE (CASE WHEN fielder_name = '--' THEN 'No Throw' ELSE fielder_name END AS fielder_name),
              target_base AS base
       FROM lead_tracks WHERE result IN ('SB', 'CS') AND lead_distance_gained IS NOT NULL
         AND lead_distance_gained <> '--'),
ld1 AS (SELECT * FROM ld QUALIFY count(*) OVER (PARTITION BY {_KEYS}) = 1),
tr AS (SELECT th1.game_date, th1.catcher_name, th1.pitcher_name, th1.runner_name, th1.base, th1.result,
              th1.catcher_id, th1.throw_speed, th1.exchange, ld1.runner_id,
              TRY_CAST(ld1.lead_distance_gained AS DOUBLE) AS lead_distance_gained,
              TRY_CAST(ld1.pitcher_first_move AS DOUBLE) AS pitcher_first_move,
              TRY_CAST(ld1.at_pitch_release AS DOUBLE) AS at_pitch_release
       FROM th1 JOIN ld1 ON {' AND '.join(f'th1.{k} IS NOT DISTINCT FROM ld1.{k}' for k in TRACK_KEYS)}),
p AS (SELECT *, split_part(player_name, ',', 1) || ', ' ||
                substr(trim(substr(player_name, strpos(player_name, ',') + 1)), 1, 1) || '.' AS pitcher_abbr
      FROM steal_pitches),
p1 AS (SELECT * FROM p
       QUALIFY count(*) OVER (PARTITION BY game_date, pitcher_abbr, fielder_2, on_1b, target_base, sba_outcome) = 1)
SELECT p1.steal_pitch_id, p1.game_date, p1.pitcher_abbr, tr.catcher_name, tr.runner_name, p1.p_throws,
       p1.release_speed, p1.release_extension, {_FLIGHT.replace('release_', 'p1.release_')} AS flight_time,
       {_CLASS.replace('pitch_type', 'p1.pitch_type')} AS pitch_class, tr.throw_speed, tr.exchange,
       tr.lead_distance_gained, tr.pitcher_first_move, tr.at_pitch_release, p1.target_base,
       CASE WHEN p1.sba_outcome = 'SB' THEN 1 ELSE 0 END AS stole
FROM p1 JOIN tr
  ON p1.game_date = strptime(tr.game_date, '%-m/%-d/%Y')::DATE AND p1.pitcher_abbr = tr.pitcher_name
 AND p1.fielder_2 = tr.catcher_id AND p1.target_base = tr.base AND p1.sba_outcome = tr.result
 AND (CASE p1.target_base WHEN '2B' THEN p1.on_1b WHEN '3B' THEN p1.on_2b END) = tr.runner_id
"""

PITCHER_PITCH_CLASS_PROFILES_SQL = f"""
SELECT player_name, {_CLASS} AS pitch_class, count(*) AS n_pitches, avg(release_speed) AS avg_speed,
       avg(release_extension) AS avg_extension, avg({_FLIGHT}) AS avg_flight_time,
       arg_min(p_throws, (-cnt, p_throws)) AS p_throws
FROM (SELECT *, count(*) OVER (PARTITION BY player_name, {_CLASS}, p_throws) AS cnt FROM steal_pitches)
GROUP BY ALL
"""

CATCHER_THROW_PROFILES_SQL = """
SELECT catcher_full_name, base, count(*) AS n_throws, avg(throw_speed) AS avg_throw_speed,
       avg(exchange) AS avg_exchange, avg(accuracy) AS avg_accuracy, avg(teamwork) AS avg_teamwork
FROM throw_tracks WHERE throw_type IN ('Ground', 'On Fly') GROUP BY ALL
"""

RUNNER_LEAD_PROFILES_SQL = """
WITH l AS (SELECT runner_full_name, target_base, TRY_CAST(lead_distance_gained AS DOUBLE) AS lg,
                  TRY_CAST(pitcher_first_move AS DOUBLE) AS fm, TRY_CAST(at_pitch_release AS DOUBLE) AS ar
           FROM lead_tracks WHERE lead_distance_gained IS NOT NULL AND lead_distance_gained <> '--'),
q AS (SELECT runner_full_name FROM l WHERE target_base = '2B' GROUP BY 1 HAVING count(*) >= 7)
SELECT runner_full_name, target_base, count(*) AS n_attempts, avg(lg) AS avg_lead_gained,
       avg(fm) AS avg_first_move, avg(ar) AS avg_at_release
FROM l WHERE runner_full_name IN (SELECT runner_full_name FROM q) GROUP BY ALL
"""

PROFILE_CSV_EXPORT_SQL = f"""
SELECT 'pitcher' AS profile, count(*) AS n_rows FROM ({PITCHER_PITCH_CLASS_PROFILES_SQL})
UNION ALL SELECT 'catcher', count(*) FROM ({CATCHER_THROW_PROFILES_SQL})
UNION ALL SELECT 'runner', count(*) FROM ({RUNNER_LEAD_PROFILES_SQL})
"""

MATCHUP_PROFILE_EXPANSION_SQL = f"""
WITH pp AS ({PITCHER_PITCH_CLASS_PROFILES_SQL}),
cp AS ({CATCHER_THROW_PROFILES_SQL}),
rp AS ({RUNNER_LEAD_PROFILES_SQL}),
u AS (SELECT *, n_pitches / sum(n_pitches) OVER (PARTITION BY player_name) AS usage
      FROM pp WHERE pitch_class <> 'Other'),
r AS (SELECT request_id, pitcher, catcher, runner, upper(trim(target_base)) AS target_base FROM matchup_requests)
SELECT r.request_id, u.pitch_class, u.usage, u.p_throws, u.avg_speed, u.avg_extension, u.avg_flight_time,
       CASE WHEN ce.base IS NOT NULL THEN ce.avg_throw_speed ELSE c2.avg_throw_speed END AS avg_throw_speed,
       CASE WHEN ce.base IS NOT NULL THEN ce.avg_exchange ELSE c2.avg_exchange END AS avg_exchange,
       CASE WHEN re.target_base IS NOT NULL THEN re.avg_lead_gained ELSE r2.avg_lead_gained END AS avg_lead_gained,
       CASE WHEN re.target_base IS NOT NULL THEN re.avg_first_move ELSE r2.avg_first_move END AS avg_first_move,
       CASE WHEN re.target_base IS NOT NULL THEN re.avg_at_release ELSE r2.avg_at_release END AS avg_at_release,
       r.target_base
FROM r JOIN u ON u.player_name = r.pitcher
LEFT JOIN cp ce ON ce.catcher_full_name = r.catcher AND ce.base = r.target_base
LEFT JOIN cp c2 ON c2.catcher_full_name = r.catcher AND c2.base = '2B'
LEFT JOIN rp re ON re.runner_full_name = r.runner AND re.target_base = r.target_base
LEFT JOIN rp r2 ON r2.runner_full_name = r.runner AND r2.target_base = '2B'
"""
