import pytest

from fieldbook.plans import comparisons as cp
from fieldbook.plans.box_files import box_file_load, load_box_files
from fieldbook.session import work_folder
from tests.compare import assert_matches_sql

CASES = [
    (cp.range_player_totals, cp.RANGE_PLAYER_TOTALS_SQL),
    (cp.pitch_clock_effect, cp.PITCH_CLOCK_EFFECT_SQL),
    (cp.home_away_distributions, cp.HOME_AWAY_DISTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, base), sql, base, rel=1e-7, abs_=1e-9) > 0


def test_equal_values_fall_into_the_first_bin(spark):
    rows = spark.createDataFrame([("h", 0.0, 5.0), ("h", 0.0, 5.0), ("h", None, 9.0)], "statistic string, distance double, value double")
    found = {(r.venue, r.bin): (r.n, r.share) for r in cp.venue_histograms(rows).collect()}
    assert len(found) == 60 and found["home", 1] == (2, 1.0) and found["away", 1] == (0, None)


def test_box_lines_by_header(spark):
    # Lines made up for this test.
    lines = [
        ("a.csv", 1, '"", Game_ID ,PLAYER,"Team",ip,so,notes\r'),
        ("a.csv", 2, '1,1e+05,"Lee, ""Al""",X,4.1,NA,\r'),
        ("a.csv", 3, "2,7,Ann,X,4.1,1.5,"),
        ("a.csv", 4, "3,7,Ann,X"),
        ("a.csv", 5, "4,,Ann,X,1,1,"),
        ("a.csv", 6, "5,7,NA,X,1,1,"),
        ("a.csv", 7, ",8,Ann,,x,1,"),
        ("b.csv", 2, "1,2"),
    ]
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], "line_id long, file_name string, line_no int, line string")
    folder = work_folder(spark, "test-box-files")
    good = load_box_files(rows, f"{folder}/lines", f"{folder}/bad").collect()
    assert [(r.line_id, r.game_id, r.player, r.team, r.ip, r.so, r.hr_a) for r in good] == [(1, 100000, 'Lee, "Al"', "X", 4.1, None, None)]
    bad = {r.line_id: r.reason for r in spark.read.parquet(f"{folder}/bad").collect()}
    assert bad == {2: "bad so", 3: "number of values", 4: "no game_id", 5: "no player", 6: "bad ip", 7: "no header"}


def test_most_delivered_box_lines_load(spark, sf001):
    total = spark.read.parquet(f"{sf001}/box_files.parquet").where("line_no > 1").count()
    assert 0.8 * total < box_file_load(spark, sf001).count() < total
