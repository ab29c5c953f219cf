"""The player profiles as files, and the short texts that the matchup tool shows for them.

Profiles leave as CSV folders and are read back as the tool does, each with its
charset: pitchers and catchers are UTF-8, runners Windows-1252, which the
program that keeps the runner list expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.measures import format_measure, nan_to_null, ratio
from fieldbook.plans.steals import (
    CATCHER_THROW_PROFILES_SQL,
    PITCHER_PITCH_CLASS_PROFILES_SQL,
    RUNNER_LEAD_PROFILES_SQL,
    profiles,
)
from fieldbook.session import work_folder
from fieldbook.sources.csv import read_csv
from fieldbook.sources.publish import current_path, publish_csv

CHARSETS = {"pitcher": "UTF-8", "catcher": "UTF-8", "runner": "windows-1252"}


def short_number(col: Column | str, digits: int = 1) -> Column:
    """Report text without trailing zeros or a signed zero; 'NA' for a missing value."""
    text = F.regexp_replace(format_measure(nan_to_null(col), digits), r"\.?0+$", "")
    return F.coalesce(F.when(text == "-0", "0").otherwise(text), F.lit("NA"))


def cards(tables: dict[str, DataFrame]) -> DataFrame:
    """kind, player, part and card of every profile; the pitch class Other is left out."""
    classes = tables["pitcher"].where("pitch_class <> 'Other'")
    total = F.sum("n_pitches").over(Window.partitionBy("player_name"))
    usage = short_number(ratio("n_pitches", total) * 100)
    parts = [
        ("pitcher", classes, "player_name", "pitch_class", F.concat(usage, F.lit("% usage | "), short_number("avg_speed"))),
        ("catcher", tables["catcher"], "catcher_full_name", "base",
         F.concat_ws(" | ", short_number("avg_throw_speed"), short_number("avg_exchange", 2), short_number("avg_accuracy"))),
        ("runner", tables["runner"], "runner_full_name", "target_base",
         F.concat_ws(" | ", *map(short_number, ("avg_lead_gained", "avg_first_move", "avg_at_release")))),
    ]
    found = [t.select(F.lit(kind).alias("kind"), F.col(player).alias("player"), F.col(part).alias("part"), card.alias("card"))
             for kind, t, player, part, card in parts]
    return found[0].unionByName(found[1]).unionByName(found[2])


def exported(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write every profile table as CSV under ``root`` and read it back."""
    back = {}
    for kind, table in tables.items():
        publish_csv(table, f"{root}/{kind}", CHARSETS[kind])
        back[kind] = read_csv(spark, current_path(spark, f"{root}/{kind}"), table.schema, CHARSETS[kind])
    return back


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card texts of all pitcher, catcher and runner profiles, from the exported files."""
    return cards(exported(spark, profiles(spark, base_dir), work_folder(spark, "profile-files")))


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------


def _number(value: str, digits: int = 1) -> str:
    return f"coalesce(regexp_replace(regexp_replace(printf('%.{digits}f', {value}), '[.]?0+$', ''), '^-0$', '0'), 'NA')"


PROFILE_REPORT_SQL = f"""
SELECT 'pitcher' AS kind, player_name AS player, pitch_class AS part,
       {_number("100.0 * n_pitches / sum(n_pitches) OVER (PARTITION BY player_name)")} || '% usage | ' || {_number("avg_speed")} AS card
FROM ({PITCHER_PITCH_CLASS_PROFILES_SQL}) WHERE pitch_class <> 'Other'
UNION ALL
SELECT 'catcher', catcher_full_name, base,
       {_number("avg_throw_speed")} || ' | ' || {_number("avg_exchange", 2)} || ' | ' || {_number("avg_accuracy")}
FROM ({CATCHER_THROW_PROFILES_SQL})
UNION ALL
SELECT 'runner', runner_full_name, target_base,
       {_number("avg_lead_gained")} || ' | ' || {_number("avg_first_move")} || ' | ' || {_number("avg_at_release")}
FROM ({RUNNER_LEAD_PROFILES_SQL})
"""
