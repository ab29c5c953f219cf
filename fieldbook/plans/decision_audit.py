"""What teams did on fourth down against what the conversion model recommends.

Play deliveries go into a current table partitioned by season and week. The
audit reads only the seasons it needs from there: the logistic conversion model
learns from the earlier ones, and every fourth down of the latest one, kicks
included, is scored with the form that both teams brought to the game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.plans.football import ATTEMPT_PLAY_TYPES, GO_THRESHOLD, attach_matchup_strength, strength_before
from fieldbook.plans.fourth_down_models import (
    ALL_SEASONS,
    LABEL,
    MODEL_INPUTS,
    TEST_SEASON,
    ConversionModels,
    complete,
)
from fieldbook.plans.live import load_plays, load_seasons
from fieldbook.session import work_folder
from fieldbook.sources.tables import read_table

KICKS = ("punt", "field_goal")
GO, KICK = "go", "kick"


def scored_decisions(models: ConversionModels, audited: DataFrame, threshold: float = GO_THRESHOLD) -> DataFrame:
    """The audited plays whose model inputs are all known, with ``p_convert`` and ``advice``."""
    plays = complete(audited).select("game_id", "play_id", "season", "posteam", "play_type", *MODEL_INPUTS)
    advice = F.when(F.col("p_convert") > threshold, GO).otherwise(KICK)
    return models.score("logistic", plays).withColumn("advice", advice)


def audit_by_team(audited: DataFrame, scored: DataFrame) -> DataFrame:
    """Per team in possession: decisions, advice, and how often they differ."""
    went = F.col("play_type").isin(*ATTEMPT_PLAY_TYPES)
    advised = F.col("advice") == GO
    counts = scored.groupBy("posteam").agg(
        F.count("*").alias("scored"),
        F.count_if(went).alias("went"),
        F.count_if(advised).alias("advised_go"),
        F.count_if(~went & advised).alias("kicked_against_advice"),
        F.count_if(went & ~advised).alias("went_against_advice"),
        F.avg("p_convert").alias("mean_p_convert"),
    )
    totals = audited.groupBy("posteam").agg(F.count("*").alias("fourth_downs"))
    joined = totals.alias("t").join(counts.alias("c"), F.col("t.posteam").eqNullSafe(F.col("c.posteam")), "left")
    whole = ["scored", "went", "advised_go", "kicked_against_advice", "went_against_advice"]
    return joined.select("t.posteam", "fourth_downs", *(F.coalesce(c, F.lit(0)).alias(c) for c in whole), "mean_p_convert")


def fourth_down_decision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of every team's fourth downs in the latest season; the scored plays are written beside the plays table."""
    root = work_folder(spark, "decision-audit")
    load_plays(read_table(spark, base_dir, "plays"), root, "full-load")
    fourth = load_seasons(spark, root, *ALL_SEASONS).where("down = 4")
    attempts = attach_matchup_strength(fourth.where(F.col("play_type").isin(*ATTEMPT_PLAY_TYPES)))
    models = ConversionModels(spark, base_dir, attempts.select("game_id", "play_id", "season", LABEL, *MODEL_INPUTS))
    latest = load_seasons(spark, root, TEST_SEASON, TEST_SEASON).where("down = 4")
    audited = strength_before(latest.where(F.col("play_type").isin(*KICKS, *ATTEMPT_PLAY_TYPES)))
    scored = scored_decisions(models, audited)
    scored.write.parquet(f"{root}/scored")
    return audit_by_team(audited, spark.read.schema(scored.schema).parquet(f"{root}/scored"))
