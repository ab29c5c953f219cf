"""Pitch tracking and pitcher seasons: the pitch-clock comparison.

Raw pitches are validated into a clean regular-season table; pitches are
rolled up per pitcher and year into rates and features; pitcher seasons are
compared year over year and joined to WAR by display name.

Scale notes: one pitcher can hold a tenth of all pitches. Every rollup here
is a grouped aggregation, which Spark combines map-side, so a hot pitcher
reaches the reducers as one partial row per map task. Windows only run on
tables already reduced to one row per pitcher and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.codes import (
    CLOCK_VIOLATIONS,
    HIT_EVENTS,
    SWING_DESCRIPTIONS,
    change_label,
    joint_change_label,
    pitch_class,
    threshold_label,
)
from fieldbook.functions.measures import nan_to_null, per_100, ratio, ratio_or_zero
from fieldbook.functions.names import abbreviated_name, display_name
from fieldbook.operators.dedup import latest_one
from fieldbook.operators.stats import (
    box_stats_by,
    describe_by,
    histogram_by,
    least_squares_by,
    null_profile,
)
from fieldbook.session import work_folder
from fieldbook.sources.tables import SCHEMAS, read_table

REGULAR_SEASON = "R"
QUALIFYING_INNINGS = 30
PITCH_COLUMNS = tuple(f.name for f in SCHEMAS["pitch_events"].fields)
DOUBLE_PITCH_COLUMNS = tuple(f.name for f in SCHEMAS["pitch_events"].fields if f.dataType.typeName() == "double")
SEASON_NUMERIC = tuple(
    f.name for f in SCHEMAS["pitcher_seasons"].fields if f.name not in ("player_id", "year", "last_name_first_name")
)


def regular_season(pitches: DataFrame) -> DataFrame:
    return pitches.where(F.col("game_type") == REGULAR_SEASON)


def result_pitches(pitches: DataFrame) -> DataFrame:
    """Regular-season pitches that ended a plate appearance."""
    return regular_season(pitches).where(F.col("events").isNotNull())


# --- validated ingest -------------------------------------------------------------------------


def pitch_problems(pitches: DataFrame) -> DataFrame:
    """Each pitch with ``_reason``: why it cannot be loaded, or null when it can."""
    reason = (
        F.when(F.col("pitch_uid").isNull(), "null pitch_uid")
        .when(F.col("game_date").isNull(), "null game_date")
        .when(F.col("pitcher").isNull(), "null pitcher")
        .when(~F.col("game_year").eqNullSafe(F.year("game_date")), "game_year differs from game_date")
    )
    return pitches.withColumn("_reason", reason)


def clean_regular_season(pitches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) tables of regular-season pitches.

    Clean rows have NaN measures as null and a null ``events`` as
    'pitch_thrown'; a repeated pitch_uid keeps its latest ``ingested_at``,
    then the smallest whole row, so a rerun always picks the same copy.
    """
    checked = pitch_problems(regular_season(pitches))
    quarantine = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    good = checked.where(F.col("_reason").isNull()).drop("_reason")
    good = good.withColumns({c: nan_to_null(c) for c in DOUBLE_PITCH_COLUMNS}).withColumn(
        "events", F.coalesce("events", F.lit("pitch_thrown"))
    )
    clean = latest_one(good.select(*PITCH_COLUMNS), ["pitch_uid"], "ingested_at")
    return clean, quarantine


def write_clean_pitches(pitches: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the clean pitch table partitioned by game_year, and its quarantine.

    Both writes replace the folders whole, and the selection of rows is
    deterministic, so running again after a stop yields the same table.
    The rows are range partitioned on (game_year, pitch_uid) before the
    write: each task writes files for one or two years, and a season (a
    third of all pitches when three are loaded) is spread over many tasks
    instead of one.
    Returns the clean table as read back from ``table_dir``.
    """
    clean, quarantine = clean_regular_season(pitches)
    quarantine.write.mode("overwrite").parquet(quarantine_dir)
    clean.repartitionByRange("game_year", "pitch_uid").write.mode("overwrite").partitionBy("game_year").parquet(
        table_dir
    )
    spark = pitches.sparkSession
    return spark.read.schema(SCHEMAS["pitch_events"]).parquet(table_dir).select(*PITCH_COLUMNS)


# --- pitch rollups ----------------------------------------------------------------------------


def game_type_summary(pitches: DataFrame) -> DataFrame:
    return pitches.groupBy("game_type").agg(
        F.count(F.lit(1)).alias("n_pitches"), F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date")
    )


def name_keys(pitches: DataFrame) -> DataFrame:
    names = pitches.where(F.col("player_name").isNotNull()).select("player_name").distinct()
    return names.select(
        "player_name", display_name("player_name").alias("display_name"), abbreviated_name("player_name").alias("abbreviated")
    )


def clock_violations(pitches: DataFrame) -> DataFrame:
    out = regular_season(pitches).groupBy("pitcher", "game_year").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(F.col("description").isin(*CLOCK_VIOLATIONS)).alias("violations"),
    )
    return out.withColumn("per_100", per_100("violations", "pitches"))


def speed_quantiles(pitches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of release speed (rank error about n / accuracy)."""
    rows = pitches.where(F.col("release_speed").isNotNull() & F.col("pitch_type").isNotNull())
    out = rows.groupBy("pitcher", "pitch_type", "game_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("release_speed", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("pitcher", "pitch_type", "game_year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def batters_faced(pitches: DataFrame) -> DataFrame:
    """Distinct batters per pitcher and year.

    Sketches err by more than 5 % on some small groups, so batters are counted
    in two steps that both combine map-side: first per batter, then per group.
    """
    rows = pitches.where(F.col("batter").isNotNull())
    each = rows.groupBy("pitcher", "game_year", "batter").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("pitcher", "game_year").agg(
        F.sum("n").alias("n_pitches"), F.count(F.lit(1)).alias("batters_approx")
    )


def monthly_results(pitches: DataFrame) -> DataFrame:
    """Balls, strikes and balls in play per year and calendar month."""
    t = F.col("type")
    return regular_season(pitches).groupBy("game_year", F.month("game_date").alias("month")).agg(
        F.count_if(t == "B").alias("balls"), F.count_if(t == "S").alias("strikes"), F.count_if(t == "X").alias("in_play")
    )


def mean_monthly(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("game_year").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg("balls").alias("mean_balls"),
        F.avg("strikes").alias("mean_strikes"),
        F.avg("in_play").alias("mean_in_play"),
    )


def events_by_year(pitches: DataFrame, years: tuple[int, int] = (2022, 2023)) -> DataFrame:
    """Counts of each plate-appearance result side by side for two years (listed
    values, so no extra job to discover the pivot columns)."""
    rows = regular_season(pitches).where(F.col("game_year").isin(*years))
    out = rows.groupBy(F.coalesce("events", F.lit("pitch_thrown")).alias("events")).agg(
        *[F.count_if(F.col("game_year") == y).alias(f"n_{y}") for y in years]
    )
    return out


def result_features(pitches: DataFrame) -> DataFrame:
    """Mean pitch and contact measures and strikeout share per pitcher name and year."""
    means = {
        "avg_speed": "release_speed",
        "avg_launch_speed": "launch_speed",
        "avg_launch_angle": "launch_angle",
        "avg_spin": "release_spin_rate",
        "avg_pfx_x": "pfx_x",
        "avg_pfx_z": "pfx_z",
        "avg_extension": "release_extension",
    }
    out = result_pitches(pitches).groupBy("player_name", "game_year").agg(
        F.count(F.lit(1)).alias("n_results"),
        *[F.avg(nan_to_null(src)).alias(name) for name, src in means.items()],
        F.count_if(F.col("events") == "strikeout").alias("_k"),
    )
    return out.withColumn("k_share", ratio("_k", "n_results")).drop("_k")


def plate_rates(pitches: DataFrame) -> DataFrame:
    """Chase, fly, ground, hit, zone and walk rates per pitcher name and year;
    an empty denominator gives 0."""
    in_zone = F.col("zone").between(1, 9)
    outside = ~F.coalesce(in_zone, F.lit(False))
    swing = F.col("description").isin(*SWING_DESCRIPTIONS)
    bb = F.col("bb_type")
    agg = result_pitches(pitches).groupBy("player_name", "game_year").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(outside).alias("_out"),
        F.count_if(outside & swing).alias("_chase"),
        F.count(bb).alias("_bb"),
        F.count_if(bb == "fly_ball").alias("_fly"),
        F.count_if(bb == "ground_ball").alias("_ground"),
        F.count_if(F.col("events").isin(*HIT_EVENTS)).alias("_hit"),
        F.count_if(F.coalesce(in_zone, F.lit(False))).alias("_zone"),
        F.count_if(F.col("events") == "walk").alias("_walk"),
    )
    return agg.select(
        "player_name",
        "game_year",
        ratio_or_zero("_chase", "_out").alias("chase_rate"),
        ratio_or_zero("_fly", "_bb").alias("fly_rate"),
        ratio_or_zero("_ground", "_bb").alias("ground_rate"),
        ratio_or_zero("_hit", "_n").alias("hit_rate"),
        ratio_or_zero("_zone", "_n").alias("zone_rate"),
        ratio_or_zero("_walk", "_n").alias("walk_rate"),
    )


def arsenal_usage(pitches: DataFrame) -> DataFrame:
    """Share of each pitch class among a pitcher-year's non-Other pitches, and
    the pitcher-year's most frequent throwing hand (ties to the smaller).

    One aggregation on the pitch table down to (pitcher, year, class, hand)
    counts; shares and hands are then windows over that small table.
    """
    counts = regular_season(pitches).groupBy(
        "pitcher", "game_year", pitch_class("pitch_type").alias("pitch_class"), "p_throws"
    ).agg(F.count(F.lit(1)).alias("_n"))
    py = Window.partitionBy("pitcher", "game_year")
    hands = (
        counts.where(F.col("p_throws").isNotNull())
        .groupBy("pitcher", "game_year", "p_throws")
        .agg(F.sum("_n").alias("_hn"))
        .withColumn("_r", F.row_number().over(py.orderBy(F.col("_hn").desc(), F.col("p_throws").asc())))
        .where(F.col("_r") == 1)
        .select("pitcher", "game_year", "p_throws")
    )
    classes = (
        counts.where(F.col("pitch_class") != "Other")
        .groupBy("pitcher", "game_year", "pitch_class")
        .agg(F.sum("_n").alias("n"))
        .withColumn("usage", F.col("n") / F.sum("n").over(py))
    )
    return classes.join(hands, ["pitcher", "game_year"], "left").select(
        "pitcher", "game_year", "pitch_class", "n", "usage", "p_throws"
    )


# --- pitcher seasons --------------------------------------------------------------------------


def qualified(seasons: DataFrame) -> DataFrame:
    return seasons.where(F.col("p_formatted_ip") >= QUALIFYING_INNINGS)


def league_rates(seasons: DataFrame) -> DataFrame:
    return qualified(seasons).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_pitchers"),
        F.avg("k_percent").alias("mean_k_percent"),
        F.avg("bb_percent").alias("mean_bb_percent"),
        F.sum("p_earned_run").alias("total_earned_runs"),
    )


def one_row_per_season(seasons: DataFrame) -> DataFrame:
    """One row per player_id and year; repeated rows are averaged column by column."""
    return seasons.groupBy("player_id", "year").agg(
        F.first("last_name_first_name").alias("last_name_first_name"), *[F.avg(c).alias(c) for c in SEASON_NUMERIC]
    )


def consecutive_seasons(seasons: DataFrame, cols: list[str]) -> DataFrame:
    """Rows that have a season for year - 1, with that season's values as ``_prev_<col>``."""
    w = Window.partitionBy("player_id").orderBy("year")
    prev = {f"_prev_{c}": F.lag(c).over(w) for c in cols}
    out = one_row_per_season(seasons).withColumns({"_prev_year": F.lag("year").over(w), **prev})
    return out.where(F.col("_prev_year") == F.col("year") - 1)


def season_deltas(seasons: DataFrame) -> DataFrame:
    src = {"k_diff": "k_percent", "bb_diff": "bb_percent", "speed_diff": "fastball_avg_speed", "ba_diff": "p_opp_batting_avg"}
    out = consecutive_seasons(seasons, list(src.values()))
    out = out.select("player_id", "year", *[(F.col(c) - F.col(f"_prev_{c}")).alias(d) for d, c in src.items()])
    return out.withColumn("joint_label", joint_change_label("k_diff", "ba_diff"))


def season_pct_changes(seasons: DataFrame) -> DataFrame:
    src = {
        "k_pct_change": "k_percent",
        "bb_pct_change": "bb_percent",
        "whiff_pct_change": "whiff_percent",
        "hard_hit_pct_change": "hard_hit_percent",
    }
    out = consecutive_seasons(seasons, list(src.values()))
    return out.select(
        "player_id",
        "year",
        *[F.try_divide(F.col(c) - F.col(f"_prev_{c}"), F.col(f"_prev_{c}")).alias(n) for n, c in src.items()],
    )


def two_season_speed(seasons: DataFrame, first: int = 2022, second: int = 2023) -> DataFrame:
    rows = seasons.where(F.col("fastball_avg_speed").isNotNull() & F.col("year").isin(first, second))
    speed = F.col("fastball_avg_speed")
    out = rows.groupBy("player_id").agg(
        F.avg(F.when(F.col("year") == first, speed)).alias(f"speed_{first}"),
        F.avg(F.when(F.col("year") == second, speed)).alias(f"speed_{second}"),
    )
    out = out.where(F.col(f"speed_{first}").isNotNull() & F.col(f"speed_{second}").isNotNull())
    return out.withColumn("change", F.col(f"speed_{second}") - F.col(f"speed_{first}"))


def war_by_year(value: DataFrame) -> DataFrame:
    """WAR summed over stints and ERA-minus averaged, per pitcher name and year."""
    rows = value.where((F.col("is_p") == "Y") & F.col("player_name").isNotNull() & F.col("year_id").isNotNull())
    return rows.groupBy("player_name", "year_id").agg(
        F.coalesce(F.sum("war"), F.lit(0.0)).alias("war"),
        F.avg("era_minus").alias("era_minus"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def war_panel(war: DataFrame, years: tuple[int, int, int] = (2021, 2022, 2023)) -> DataFrame:
    """Pitchers with WAR in each of three years, their changes and the last change's label."""
    y1, y2, y3 = years
    rows = war.where(F.col("year_id").isin(*years))
    wide = rows.groupBy("player_name").agg(
        *[F.sum(F.when(F.col("year_id") == y, F.col("war"))).alias(f"war_{y}") for y in years],
        F.count(F.lit(1)).alias("_years"),
    ).where(F.col("_years") == len(years))
    return wide.select(
        "player_name",
        f"war_{y1}",
        f"war_{y2}",
        f"war_{y3}",
        (F.col(f"war_{y2}") - F.col(f"war_{y1}")).alias(f"change_{y2}"),
        (F.col(f"war_{y3}") - F.col(f"war_{y2}")).alias(f"change_{y3}"),
    ).withColumn(f"label_{y3}", change_label(f"change_{y3}"))


def features_with_value(seasons: DataFrame, war: DataFrame) -> DataFrame:
    """Season features joined to WAR and ERA-minus by display name and year."""
    s = seasons.withColumn("display_name", display_name("last_name_first_name"))
    joined = s.join(
        war.select(F.col("player_name").alias("display_name"), F.col("year_id").alias("year"), "war", "era_minus"),
        ["display_name", "year"],
        "inner",
    )
    return joined.select(
        "player_id",
        "year",
        "display_name",
        "k_percent",
        "bb_percent",
        "whiff_percent",
        (F.col("k_percent") * F.col("whiff_percent")).alias("k_whiff"),
        "war",
        "era_minus",
        threshold_label("era_minus", 100).alias("target"),
        *[F.col(c).alias(f"_s_{c}") for c in SEASON_NUMERIC],
    )


# --- jobs over a folder of tables -------------------------------------------------------------


def _pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pitch_events")


def _seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pitcher_seasons")


def pitch_ingest_regular_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw pitches and write the clean regular-season table partitioned by year."""
    out = work_folder(spark, "pitch-ingest")
    return write_clean_pitches(_pitches(spark, base_dir), f"{out}/pitches", f"{out}/quarantine")


def pitch_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and nulls per column of the raw pitch table, most nulls first."""
    return null_profile(_pitches(spark, base_dir)).orderBy(F.col("n_null").desc(), "column_name")


def pitch_game_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct game types with pitch counts and date range."""
    return game_type_summary(_pitches(spark, base_dir))


def player_name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display ('First Last') and abbreviated ('Last, F.') keys for every pitcher name."""
    return name_keys(_pitches(spark, base_dir))


def timer_violation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitch-clock violations per 100 regular-season pitches, per pitcher and year."""
    return clock_violations(_pitches(spark, base_dir))


def velocity_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of release speed per pitcher, pitch type and year."""
    return speed_quantiles(_pitches(spark, base_dir))


def distinct_batters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct batters faced per pitcher and year."""
    return batters_faced(_pitches(spark, base_dir))


def monthly_pitch_result_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balls, strikes and balls in play per year and month of the regular season."""
    return monthly_results(_pitches(spark, base_dir))


def mean_monthly_pitch_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly balls, strikes and balls in play per year."""
    return mean_monthly(monthly_results(_pitches(spark, base_dir)))


def event_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plate-appearance results counted side by side for 2022 and 2023."""
    return events_by_year(_pitches(spark, base_dir))


def pitcher_result_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pitch and contact measures and strikeout share per pitcher and year."""
    return result_features(_pitches(spark, base_dir))


def pitcher_plate_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chase, fly-ball, ground-ball, hit, zone and walk rates per pitcher and year."""
    return plate_rates(_pitches(spark, base_dir))


def pitcher_arsenal_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each pitch class and the throwing hand per pitcher and year."""
    return arsenal_usage(_pitches(spark, base_dir))


def league_season_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """League means of strikeout and walk rates and total earned runs of qualified pitchers."""
    return league_rates(_seasons(spark, base_dir))


def era_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of qualified pitchers' ERA per year."""
    return describe_by(qualified(_seasons(spark, base_dir)), ["year"], "p_era")


def era_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot quartiles, whiskers and outliers of qualified pitchers' ERA per year."""
    return box_stats_by(qualified(_seasons(spark, base_dir)), ["year"], "p_era")


def era_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width ERA bins per year over that year's own range."""
    return histogram_by(qualified(_seasons(spark, base_dir)), ["year"], "p_era", bins=10)


def strikeout_era_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares lines of ERA on strikeout rate and on walk rate per year."""
    q = qualified(_seasons(spark, base_dir))
    long = q.select(
        "year",
        "p_era",
        F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.col(x).alias("xv")) for x in ("k_percent", "bb_percent")])).alias("kv"),
    ).select("year", "kv.x", "kv.xv", "p_era")
    return least_squares_by(long, ["year", "x"], "xv", "p_era")


def fastball_velocity_two_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """2022 and 2023 fastball speed side by side for pitchers with both seasons."""
    return two_season_speed(_seasons(spark, base_dir))


def war_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """WAR summed over stints and ERA-minus averaged per pitcher and year."""
    return war_by_year(read_table(spark, base_dir, "player_value"))


def war_change_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitchers with WAR in 2021-2023, year-over-year changes and the 2023 label."""
    return war_panel(war_totals(spark, base_dir))


def pitcher_season_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change from the previous season in rates and speed, with a joint label."""
    return season_deltas(_seasons(spark, base_dir))


def pitcher_pct_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional change from the previous season in four rates."""
    return season_pct_changes(_seasons(spark, base_dir))


FEATURES_WITH_VALUE_COLUMNS = (
    "player_id", "year", "display_name", "k_percent", "bb_percent", "whiff_percent", "k_whiff", "war", "era_minus", "target",
)


def pitcher_features_with_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season features with WAR, ERA-minus, the ERA-minus >= 100 target and a strikeout-whiff product."""
    return features_with_value(_seasons(spark, base_dir), war_totals(spark, base_dir)).select(*FEATURES_WITH_VALUE_COLUMNS)


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------

_PITCH_COLS = ", ".join(PITCH_COLUMNS)
_CLEANED = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_PITCH_COLUMNS
    else "coalesce(events, 'pitch_thrown') AS events" if c == "events" else c
    for c in PITCH_COLUMNS
)

PITCH_INGEST_REGULAR_SEASON_SQL = f"""
WITH g AS (
  SELECT {_CLEANED} FROM pitch_events
  WHERE game_type = 'R' AND pitch_uid IS NOT NULL AND game_date IS NOT NULL AND pitcher IS NOT NULL
    AND game_year IS NOT DISTINCT FROM year(game_date)),
r AS (SELECT *, row_number() OVER (PARTITION BY pitch_uid ORDER BY ingested_at DESC NULLS LAST,
        {", ".join(f"{c} ASC NULLS FIRST" for c in PITCH_COLUMNS)}) AS rn FROM g)
SELECT {_PITCH_COLS} FROM r WHERE rn = 1
"""

PITCH_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NULL) = count(*) AS all_null FROM pitch_events"
    for c in PITCH_COLUMNS
)

PITCH_GAME_TYPES_SQL = """
SELECT game_type, count(*) AS n_pitches, min(game_date) AS first_date, max(game_date) AS last_date
FROM pitch_events GROUP BY game_type
"""

PLAYER_NAME_KEYS_SQL = """
SELECT player_name,
       CASE WHEN strpos(player_name, ',') > 0 THEN
         trim(substr(player_name, strpos(player_name, ',') + 1)) || ' ' || trim(split_part(player_name, ',', 1)) END AS display_name,
       CASE WHEN strpos(player_name, ',') > 0 THEN
         split_part(player_name, ',', 1) || ', ' || substr(trim(substr(player_name, strpos(player_name, ',') + 1)), 1, 1) || '.' END AS abbreviated
FROM (SELECT DISTINCT player_name FROM pitch_events WHERE player_name IS NOT NULL)
"""

TIMER_VIOLATION_RATE_SQL = """
SELECT pitcher, game_year, count(*) AS pitches,
       count(*) FILTER (WHERE description IN ('automatic_ball', 'automatic_strike')) AS violations,
       100.0 * count(*) FILTER (WHERE description IN ('automatic_ball', 'automatic_strike')) / count(*) AS per_100
FROM pitch_events WHERE game_type = 'R' GROUP BY pitcher, game_year
"""

MONTHLY_PITCH_RESULT_CROSSTAB_SQL = """
SELECT game_year, month(game_date)::INT AS month,
       count(*) FILTER (WHERE type = 'B') AS balls, count(*) FILTER (WHERE type = 'S') AS strikes,
       count(*) FILTER (WHERE type = 'X') AS in_play
FROM pitch_events WHERE game_type = 'R' GROUP BY ALL
"""

MEAN_MONTHLY_PITCH_RESULTS_SQL = f"""
SELECT game_year, count(*) AS n_months, avg(balls) AS mean_balls, avg(strikes) AS mean_strikes, avg(in_play) AS mean_in_play
FROM ({MONTHLY_PITCH_RESULT_CROSSTAB_SQL}) GROUP BY game_year
"""

EVENT_YEAR_PIVOT_SQL = """
SELECT coalesce(events, 'pitch_thrown') AS events,
       count(*) FILTER (WHERE game_year = 2022) AS n_2022, count(*) FILTER (WHERE game_year = 2023) AS n_2023
FROM pitch_events WHERE game_type = 'R' AND game_year IN (2022, 2023) GROUP BY 1
"""

_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

PITCHER_RESULT_FEATURES_SQL = f"""
SELECT player_name, game_year, count(*) AS n_results,
       avg({_NN.format(c="release_speed")}) AS avg_speed, avg({_NN.format(c="launch_speed")}) AS avg_launch_speed,
       avg({_NN.format(c="launch_angle")}) AS avg_launch_angle, avg({_NN.format(c="release_spin_rate")}) AS avg_spin,
       avg({_NN.format(c="pfx_x")}) AS avg_pfx_x, avg({_NN.format(c="pfx_z")}) AS avg_pfx_z,
       avg({_NN.format(c="release_extension")}) AS avg_extension,
       (count(*) FILTER (WHERE events = 'strikeout'))::DOUBLE / count(*) AS k_share
FROM pitch_events WHERE game_type = 'R' AND events IS NOT NULL GROUP BY player_name, game_year
"""

PITCHER_PLATE_RATES_SQL = """
WITH r AS (
  SELECT player_name, game_year, coalesce(zone BETWEEN 1 AND 9, false) AS in_zone,
         description IN ('swinging_strike', 'swinging_strike_blocked', 'foul', 'foul_tip', 'hit_into_play') AS swing,
         bb_type, events
  FROM pitch_events WHERE game_type = 'R' AND events IS NOT NULL)
SELECT player_name, game_year,
       coalesce((count(*) FILTER (WHERE NOT in_zone AND swing))::DOUBLE / nullif(count(*) FILTER (WHERE NOT in_zone), 0), 0) AS chase_rate,
       coalesce((count(*) FILTER (WHERE bb_type = 'fly_ball'))::DOUBLE / nullif(count(bb_type), 0), 0) AS fly_rate,
       coalesce((count(*) FILTER (WHERE bb_type = 'ground_ball'))::DOUBLE / nullif(count(bb_type), 0), 0) AS ground_rate,
       (count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')))::DOUBLE / count(*) AS hit_rate,
       (count(*) FILTER (WHERE in_zone))::DOUBLE / count(*) AS zone_rate,
       (count(*) FILTER (WHERE events = 'walk'))::DOUBLE / count(*) AS walk_rate
FROM r GROUP BY player_name, game_year
"""

_CLASS = """CASE WHEN pitch_type IN ('FF', 'SI', 'FC') THEN 'Fast'
  WHEN pitch_type IN ('SL', 'ST', 'CU', 'KC', 'SV', 'SC') THEN 'Break'
  WHEN pitch_type IN ('CH', 'FS', 'FO') THEN 'Off' ELSE 'Other' END"""

PITCHER_ARSENAL_USAGE_SQL = f"""
WITH r AS (SELECT pitcher, game_year, p_throws, {_CLASS} AS pitch_class FROM pitch_events WHERE game_type = 'R'),
h AS (SELECT pitcher, game_year, p_throws FROM (
        SELECT pitcher, game_year, p_throws, row_number() OVER (PARTITION BY pitcher, game_year ORDER BY count(*) DESC, p_throws) AS rn
        FROM r WHERE p_throws IS NOT NULL GROUP BY pitcher, game_year, p_throws) WHERE rn = 1),
c AS (SELECT pitcher, game_year, pitch_class, count(*) AS n FROM r WHERE pitch_class <> 'Other' GROUP BY ALL)
SELECT c.pitcher, c.game_year, c.pitch_class, c.n, c.n / sum(c.n) OVER (PARTITION BY c.pitcher, c.game_year) AS usage, h.p_throws
FROM c LEFT JOIN h USING (pitcher, game_year)
"""

_QUALIFIED = "(SELECT * FROM pitcher_seasons WHERE p_formatted_ip >= 30)"

LEAGUE_SEASON_RATES_SQL = f"""
SELECT year, count(*) AS n_pitchers, avg(k_percent) AS mean_k_percent, avg(bb_percent) AS mean_bb_percent,
       sum(p_earned_run)::BIGINT AS total_earned_runs
FROM {_QUALIFIED} GROUP BY year
"""

ERA_DESCRIBE_SQL = f"""
SELECT year, count(p_era) AS n, avg(p_era) AS mean, CASE WHEN count(p_era) > 1 THEN stddev_samp(p_era) END AS stddev,
       min(p_era) AS min, quantile_cont(p_era, 0.25) AS q1, quantile_cont(p_era, 0.5) AS median,
       quantile_cont(p_era, 0.75) AS q3, max(p_era) AS max
FROM {_QUALIFIED} WHERE p_era IS NOT NULL GROUP BY year
"""

ERA_BOX_STATS_SQL = f"""
WITH v AS (SELECT year, p_era AS v FROM {_QUALIFIED} WHERE p_era IS NOT NULL),
q AS (SELECT year, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY year)
SELECT year, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (year) GROUP BY year, q1, median, q3
"""

ERA_HISTOGRAM_SQL = f"""
WITH v AS (SELECT year, p_era AS v FROM {_QUALIFIED} WHERE p_era IS NOT NULL),
r AS (SELECT year, min(v) AS lo, max(v) AS hi FROM v GROUP BY year),
b AS (SELECT v.year, CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v.v - r.lo) / ((r.hi - r.lo) / 10))::INT + 1, 10) END AS bin
      FROM v JOIN r USING (year)),
g AS (SELECT year, lo, hi, unnest(range(1, 11)) AS bin FROM r)
SELECT g.year, g.bin::INT AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 10 AS lower, g.lo + g.bin * (g.hi - g.lo) / 10 AS upper,
       count(b.bin) AS n
FROM g LEFT JOIN b ON b.year = g.year AND b.bin = g.bin GROUP BY ALL
"""

STRIKEOUT_ERA_TREND_SQL = f"""
WITH l AS (SELECT year, 'k_percent' AS x, k_percent AS xv, p_era AS y FROM {_QUALIFIED}
           UNION ALL SELECT year, 'bb_percent', bb_percent, p_era FROM {_QUALIFIED}),
m AS (SELECT year, x, regr_count(y, xv) AS n, regr_sxx(y, xv) AS sxx, regr_syy(y, xv) AS syy, regr_sxy(y, xv) AS sxy,
             regr_avgx(y, xv) AS mx, regr_avgy(y, xv) AS my FROM l GROUP BY year, x)
SELECT year, x, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_se
FROM m
"""

FASTBALL_VELOCITY_TWO_SEASONS_SQL = """
WITH r AS (SELECT player_id, avg(fastball_avg_speed) FILTER (WHERE year = 2022) AS speed_2022,
                  avg(fastball_avg_speed) FILTER (WHERE year = 2023) AS speed_2023
           FROM pitcher_seasons WHERE fastball_avg_speed IS NOT NULL AND year IN (2022, 2023) GROUP BY player_id)
SELECT player_id, speed_2022, speed_2023, speed_2023 - speed_2022 AS change FROM r
WHERE speed_2022 IS NOT NULL AND speed_2023 IS NOT NULL
"""

WAR_TOTALS_SQL = """
SELECT player_name, year_id, coalesce(sum(war), 0) AS war, avg(era_minus) AS era_minus, count(*) AS n_rows
FROM player_value WHERE is_p = 'Y' AND player_name IS NOT NULL AND year_id IS NOT NULL GROUP BY player_name, year_id
"""

WAR_CHANGE_PANEL_SQL = f"""
WITH w AS ({WAR_TOTALS_SQL}),
p AS (SELECT player_name, sum(war) FILTER (WHERE year_id = 2021) AS war_2021, sum(war) FILTER (WHERE year_id = 2022) AS war_2022,
             sum(war) FILTER (WHERE year_id = 2023) AS war_2023, count(*) AS n
      FROM w WHERE year_id IN (2021, 2022, 2023) GROUP BY player_name)
SELECT player_name, war_2021, war_2022, war_2023, war_2022 - war_2021 AS change_2022, war_2023 - war_2022 AS change_2023,
       CASE WHEN war_2023 - war_2022 > 0 THEN 'improved' WHEN war_2023 - war_2022 < 0 THEN 'declined' ELSE 'unchanged' END AS label_2023
FROM p WHERE n = 3
"""

_ONE_PER_SEASON = """(SELECT player_id, year, avg(k_percent) AS k_percent, avg(bb_percent) AS bb_percent,
  avg(fastball_avg_speed) AS fastball_avg_speed, avg(p_opp_batting_avg) AS p_opp_batting_avg,
  avg(whiff_percent) AS whiff_percent, avg(hard_hit_percent) AS hard_hit_percent
  FROM pitcher_seasons GROUP BY player_id, year)"""

PITCHER_SEASON_DELTAS_SQL = f"""
WITH s AS {_ONE_PER_SEASON},
d AS (SELECT c.player_id, c.year, c.k_percent - p.k_percent AS k_diff, c.bb_percent - p.bb_percent AS bb_diff,
             c.fastball_avg_speed - p.fastball_avg_speed AS speed_diff, c.p_opp_batting_avg - p.p_opp_batting_avg AS ba_diff
      FROM s c JOIN s p ON p.player_id = c.player_id AND p.year = c.year - 1)
SELECT *, CASE WHEN k_diff > 0 AND ba_diff < -0.010 THEN 'Improved' WHEN k_diff < 0 AND ba_diff > 0.010 THEN 'Declined'
               ELSE 'No Change' END AS joint_label
FROM d
"""

PITCHER_PCT_CHANGES_SQL = f"""
WITH s AS {_ONE_PER_SEASON}
SELECT c.player_id, c.year,
       (c.k_percent - p.k_percent) / nullif(p.k_percent, 0) AS k_pct_change,
       (c.bb_percent - p.bb_percent) / nullif(p.bb_percent, 0) AS bb_pct_change,
       (c.whiff_percent - p.whiff_percent) / nullif(p.whiff_percent, 0) AS whiff_pct_change,
       (c.hard_hit_percent - p.hard_hit_percent) / nullif(p.hard_hit_percent, 0) AS hard_hit_pct_change
FROM s c JOIN s p ON p.player_id = c.player_id AND p.year = c.year - 1
"""

PITCHER_FEATURES_WITH_VALUE_SQL = f"""
WITH s AS (SELECT *, CASE WHEN strpos(last_name_first_name, ',') > 0 THEN
             trim(substr(last_name_first_name, strpos(last_name_first_name, ',') + 1)) || ' ' ||
             trim(split_part(last_name_first_name, ',', 1)) END AS display_name FROM pitcher_seasons),
w AS ({WAR_TOTALS_SQL})
SELECT s.player_id, s.year, s.display_name, s.k_percent, s.bb_percent, s.whiff_percent, s.k_percent * s.whiff_percent AS k_whiff,
       w.war, w.era_minus, CASE WHEN w.era_minus >= 100 THEN 1 WHEN w.era_minus < 100 THEN 0 END AS target
FROM s JOIN w ON w.player_name = s.display_name AND w.year_id = s.year
"""
