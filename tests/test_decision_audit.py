import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbook.plans import live
from fieldbook.sources.tables import read_table

AUDITED_SQL = f"""
WITH f AS (SELECT * FROM ({live.PLAYS_MERGE_CURRENT_SQL}) WHERE season = 2025 AND down = 4
             AND play_type IN ('punt', 'field_goal', 'pass', 'run')),
g AS (SELECT side, team, game_id, avg(epa) FILTER (WHERE play_type IN ('pass', 'run')) AS game_epa
      FROM (SELECT 'o' AS side, posteam AS team, * FROM f UNION ALL SELECT 'd', defteam, * FROM f) GROUP BY ALL)
SELECT f.*, coalesce((SELECT avg(game_epa) FROM g WHERE side = 'o' AND team IS NOT DISTINCT FROM f.posteam AND g.game_id < f.game_id), 0)
          + coalesce((SELECT avg(game_epa) FROM g WHERE side = 'd' AND team IS NOT DISTINCT FROM f.defteam AND g.game_id < f.game_id), 0)
          AS matchup_strength
FROM f
"""


def test_only_chosen_seasons_are_read(spark, sf001, tmp_path):
    root = str(tmp_path / "plays")
    live.load_plays(read_table(spark, sf001, "plays"), root, "all")
    chosen = live.load_seasons(spark, root, 2023, 2024)
    files = {f.split("season=")[1][:4] for f in chosen.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert files == {"2023", "2024"}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan
