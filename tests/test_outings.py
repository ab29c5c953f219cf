import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.plans import outings
from fieldbook.sources.tables import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_speed_fade_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_matches_sql(outings.outing_speed_fade(spark, base), outings.OUTING_SPEED_FADE_SQL, base, abs_=1e-7) > 0


def test_fade_ignores_the_level_of_an_outing_and_single_fastballs(spark):
    # Made-up outings: speed falls by 0.1 a pitch in both, from different levels; the third has one fastball.
    rows = [(1, 2023, game, 1, n, n, "FF" if n % 2 else "SL", level - 0.1 * n) for game, level in ((1, 95.0), (2, 80.0)) for n in range(1, 9)]
    rows.append((1, 2023, 3, 1, 1, 1, "SI", 99.0))
    columns = "pitcher long, game_year int, game_pk long, at_bat_number int, pitch_number int, pitch_uid long, pitch_type string, release_speed double"
    found = outings.speed_fade(spark.createDataFrame(rows, columns)).first()
    assert (found.n_outings, found.n_fastballs) == (3, 9) and found.fade == pytest.approx(-0.1)
    alone = outings.speed_fade(spark.createDataFrame(rows[-1:], columns)).first()
    assert alone.fade is None and alone.mean_speed == 99.0


def test_surprises_match_a_numpy_fit(spark, sf01):
    seasons = read_table(spark, sf01, "pitcher_seasons")
    found = {(r.player_id, r.metric): r for r in outings.season_surprises(seasons).collect()}
    columns = list(outings.RESULTS)
    table = seasons.where("p_formatted_ip >= 30").select("player_id", "year", *columns).toPandas().dropna().drop_duplicates(["player_id", "year"])
    by_year = {y: rows.set_index("player_id")[columns] for y, rows in table.groupby("year")}
    learned = by_year[2021].join(by_year[2022], rsuffix="_next", how="inner")
    x, y = learned[columns].to_numpy(), learned[[f"{c}_next" for c in columns]].to_numpy()
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    weights = np.linalg.solve(z.T @ z + np.diag([0] + [1] * len(columns)), z.T @ y)
    errors = np.sqrt(((y - z @ weights) ** 2).mean(0))
    asked = by_year[2022].loc[by_year[2022].index.intersection(by_year[2023].index)]
    expected = np.column_stack([np.ones(len(asked)), (asked.to_numpy() - x.mean(0)) / x.std(0)]) @ weights
    assert len(found) == expected.size > 0
    for player, row in zip(asked.index, expected):
        for metric, value, error in zip(columns, row, errors):
            r = found[player, metric]
            assert (r.expected, r.typical_error) == (pytest.approx(value), pytest.approx(error))
            assert r.surprise == pytest.approx(by_year[2023].loc[player, metric] - value) and r.notable == (abs(r.surprise) > 2 * error)


def test_new_results_change_no_expectation(spark, sf001):
    seasons = read_table(spark, sf001, "pitcher_seasons")
    changed = seasons.withColumn("k_percent", F.when(F.col("year") == 2023, F.col("k_percent") * 3 + 1).otherwise(F.col("k_percent")))
    before, after = ({(r.player_id, r.metric): r.expected for r in outings.season_surprises(s).collect()} for s in (seasons, changed))
    assert before == pytest.approx(after) and before
    assert outings.season_surprises(seasons.where("year = 2023")).count() == 0
