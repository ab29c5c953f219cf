import math

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import pitching as pt
from fieldbook.sources.tables import read_table
from tests.compare import assert_matches_sql, duck

CASES = [
    (pt.pitch_ingest_regular_season, pt.PITCH_INGEST_REGULAR_SEASON_SQL),
    (pt.pitch_null_profile, pt.PITCH_NULL_PROFILE_SQL),
    (pt.pitch_game_types, pt.PITCH_GAME_TYPES_SQL),
    (pt.player_name_keys, pt.PLAYER_NAME_KEYS_SQL),
    (pt.timer_violation_rate, pt.TIMER_VIOLATION_RATE_SQL),
    (pt.monthly_pitch_result_crosstab, pt.MONTHLY_PITCH_RESULT_CROSSTAB_SQL),
    (pt.mean_monthly_pitch_results, pt.MEAN_MONTHLY_PITCH_RESULTS_SQL),
    (pt.event_year_pivot, pt.EVENT_YEAR_PIVOT_SQL),
    (pt.pitcher_result_features, pt.PITCHER_RESULT_FEATURES_SQL),
    (pt.pitcher_plate_rates, pt.PITCHER_PLATE_RATES_SQL),
    (pt.pitcher_arsenal_usage, pt.PITCHER_ARSENAL_USAGE_SQL),
    (pt.league_season_rates, pt.LEAGUE_SEASON_RATES_SQL),
    (pt.era_describe, pt.ERA_DESCRIBE_SQL),
    (pt.era_box_stats, pt.ERA_BOX_STATS_SQL),
    (pt.era_histogram, pt.ERA_HISTOGRAM_SQL),
    (pt.strikeout_era_trend, pt.STRIKEOUT_ERA_TREND_SQL),
    (pt.fastball_velocity_two_seasons, pt.FASTBALL_VELOCITY_TWO_SEASONS_SQL),
    (pt.war_totals, pt.WAR_TOTALS_SQL),
    (pt.war_change_panel, pt.WAR_CHANGE_PANEL_SQL),
    (pt.pitcher_season_deltas, pt.PITCHER_SEASON_DELTAS_SQL),
    (pt.pitcher_pct_changes, pt.PITCHER_PCT_CHANGES_SQL),
    (pt.pitcher_features_with_value, pt.PITCHER_FEATURES_WITH_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, base), sql, base, rel=1e-7, abs_=1e-9) > 0


def test_ingest_rerun_gives_same_table(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "pitch_events")
    first = pt.write_clean_pitches(raw, str(tmp_path / "t"), str(tmp_path / "q")).collect()
    second = pt.write_clean_pitches(raw, str(tmp_path / "t"), str(tmp_path / "q")).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert spark.read.parquet(str(tmp_path / "q")).where(F.col("reason").isNull()).count() == 0


def test_change_labels(spark):
    from fieldbook.functions.codes import change_label

    df = spark.createDataFrame([(0.1,), (-0.1,), (0.0,), (None,)], "d double")
    assert [r[0] for r in df.select(change_label("d")).collect()] == ["improved", "declined", "unchanged", "unchanged"]


def test_prior_season_gap_gives_no_delta(spark):
    rows = [(1, "A, B", 2021, 0.2), (1, "A, B", 2023, 0.3)]
    seasons = spark.createDataFrame(rows, "player_id long, last_name_first_name string, year int, k_percent double")
    for c in pt.SEASON_NUMERIC:
        if c not in seasons.columns:
            seasons = seasons.withColumn(c, F.lit(None).cast("double"))
    assert pt.season_deltas(seasons).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_speed_quantiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = pt.velocity_quantiles_approx(spark, base).collect()
    con = duck(base)
    groups = con.sql(
        "SELECT pitcher, pitch_type, game_year, list(release_speed ORDER BY release_speed) FROM pitch_events "
        "WHERE release_speed IS NOT NULL AND NOT isnan(release_speed) AND pitch_type IS NOT NULL GROUP BY ALL"
    ).fetchall()
    values = {(p, t, y): v for p, t, y, v in groups}
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.pitcher, r.pitch_type, r.game_year)]
        assert r.n == len(vals)
        tol = max(1, math.floor(0.01 * r.n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            want = math.ceil(q * r.n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_batters_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.pitcher, r.game_year): r for r in pt.distinct_batters_approx(spark, base).collect()}
    want = duck(base).sql(
        "SELECT pitcher, game_year, count(*), count(DISTINCT batter) FROM pitch_events WHERE batter IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(want)
    for p, y, n, d in want:
        r = got[(p, y)]
        assert r.n_pitches == n and abs(r.batters_approx - d) <= 0.05 * d
