"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than trusting whatever a file says)
keeps column types stable across deliveries and lets a wrong file fail at
the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Flat schema from ``"name TYPE, name TYPE"`` text (all fields nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_HITTING_COUNTS = (
    "ab r h x2b x3b hr rbi tb bb ibb hbp sf sh k kl dp gdp tp sb cs picked go fo"
).split()

SCHEMAS: dict[str, T.StructType] = {
    "pitch_events": _schema(
        "pitch_uid BIGINT, game_pk BIGINT, game_date DATE, game_year INT, game_type STRING, "
        "at_bat_number INT, pitch_number INT, pitcher BIGINT, player_name STRING, batter BIGINT, "
        "p_throws STRING, stand STRING, pitch_type STRING, release_speed DOUBLE, release_spin_rate DOUBLE, "
        "release_extension DOUBLE, pfx_x DOUBLE, pfx_z DOUBLE, zone INT, type STRING, description STRING, "
        "events STRING, bb_type STRING, launch_speed DOUBLE, launch_angle DOUBLE, fielder_2 BIGINT, "
        "on_1b BIGINT, on_2b BIGINT, ingested_at TIMESTAMP_NTZ"
    ),
    "steal_pitches": _schema(
        "steal_pitch_id BIGINT, game_date DATE, pitcher BIGINT, player_name STRING, p_throws STRING, "
        "pitch_type STRING, release_speed DOUBLE, release_extension DOUBLE, fielder_2 BIGINT, "
        "on_1b BIGINT, on_2b BIGINT, target_base STRING, sba_outcome STRING"
    ),
    "throw_tracks": _schema(
        "game_date STRING, catcher_name STRING, catcher_full_name STRING, catcher_id BIGINT, "
        "pitcher_name STRING, fielder_name STRING, runner_name STRING, base STRING, result STRING, "
        "throw_type STRING, throw_speed DOUBLE, exchange DOUBLE, accuracy DOUBLE, teamwork DOUBLE"
    ),
    "lead_tracks": _schema(
        "game_date STRING, catcher_name STRING, pitcher_name STRING, fielder_name STRING, "
        "runner_name STRING, runner_full_name STRING, runner_id BIGINT, target_base STRING, "
        "result STRING, lead_distance_gained STRING, pitcher_first_move STRING, at_pitch_release STRING"
    ),
    "pitcher_seasons": _schema(
        "player_id BIGINT, last_name_first_name STRING, year INT, p_formatted_ip DOUBLE, "
        "p_total_pa INT, p_strikeout INT, p_walk INT, p_earned_run INT, p_rbi INT, "
        "p_total_stolen_base INT, k_percent DOUBLE, bb_percent DOUBLE, p_era DOUBLE, "
        "p_opp_batting_avg DOUBLE, xba DOUBLE, xslg DOUBLE, xwoba DOUBLE, launch_angle_avg DOUBLE, "
        "sweet_spot_percent DOUBLE, barrel_batted_rate DOUBLE, hard_hit_percent DOUBLE, "
        "whiff_percent DOUBLE, z_swing_percent DOUBLE, f_strike_percent DOUBLE, "
        "fastball_avg_speed DOUBLE, offspeed_avg_speed DOUBLE"
    ),
    "player_value": _schema(
        "player_code STRING, player_name STRING, year_id INT, stint_id INT, team_id STRING, "
        "is_p STRING, war DOUBLE, era_minus DOUBLE"
    ),
    "plays": _schema(
        "game_id STRING, play_id BIGINT, season INT, week INT, game_date DATE, home_team STRING, "
        "away_team STRING, posteam STRING, defteam STRING, qtr INT, down INT, ydstogo DOUBLE, "
        "yardline_100 DOUBLE, goal_to_go INT, score_differential DOUBLE, half_seconds_remaining DOUBLE, "
        "game_seconds_remaining DOUBLE, td_prob DOUBLE, epa DOUBLE, play_type STRING, "
        "fourth_down_converted INT, fourth_down_failed INT, desc STRING, updated_at TIMESTAMP_NTZ"
    ),
    "college_games": _schema(
        "game_id BIGINT, program STRING, game_date DATE, season INT, away_team STRING, "
        "away_team_runs INT, home_team STRING, home_team_runs INT, neutral_site INT, tournament INT, "
        "opponent_rpi_rank INT, program_win INT, series INT, distance_miles DOUBLE"
    ),
    "hitting_lines": _schema(
        "game_id BIGINT, team STRING, opponent STRING, player STRING, "
        + ", ".join(f"{c} INT" for c in _HITTING_COUNTS)
        + ", season INT"
    ),
    "pitching_lines": _schema(
        "game_id BIGINT, team STRING, opponent STRING, player STRING, ip DOUBLE, ha INT, er INT, "
        "bb INT, hb INT, so INT, bf INT, hr_a INT, go INT, fo INT, season INT"
    ),
    "box_files": _schema("line_id BIGINT, file_name STRING, line_no INT, line STRING"),
    "scenarios": _schema(
        "scenario_id BIGINT, yardline_100 DOUBLE, ydstogo DOUBLE, goal_to_go INT, "
        "score_differential DOUBLE, half_seconds_remaining DOUBLE, td_prob DOUBLE, "
        "matchup_strength DOUBLE, model_type STRING"
    ),
    "matchup_requests": _schema(
        "request_id BIGINT, pitcher STRING, catcher STRING, runner STRING, target_base STRING"
    ),
}

HITTING_COUNTS: tuple[str, ...] = tuple(_HITTING_COUNTS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema.

    Timestamps are stored without a time zone, so they load as
    ``TIMESTAMP_NTZ``; the jobs only compare and order them.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
