from fieldbook.functions.measures import format_measure
from fieldbook.plans import steals as st
from fieldbook.sources.csv import read_csv, read_many, tidy_headers
from fieldbook.sources.publish import current_path

PITCHER_PROFILE = (
    "player_name string, pitch_class string, n_pitches bigint, avg_speed double, avg_extension double, "
    "avg_flight_time double, p_throws string"
)


def test_profile_csv_round_trip_is_exact(spark, odd_dir, tmp_path):
    root = str(tmp_path / "csv")
    st.export_profiles(spark, odd_dir, root)
    back = read_csv(spark, current_path(spark, f"{root}/pitcher"), PITCHER_PROFILE)
    want = st.pitcher_pitch_class_profiles(spark, odd_dir)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_read_csv_conventions(spark, tmp_path):
    # Made-up file: an unnamed index column, dotted headers, NA nulls, a quoted comma,
    # and Latin-1 text.
    text = '"","Runner.Full.Name","Target.Base","Count"\n"1","Núñez, Ana","2B",NA\n"2","Bo ""B"" Lee","3B",7\n'
    path = tmp_path / "leads.csv"
    path.write_bytes(text.encode("latin-1"))
    df = read_csv(spark, str(path), encoding="ISO-8859-1")
    assert df.columns == ["row_index", "runner_full_name", "target_base", "count"]
    rows = df.orderBy("row_index").collect()
    assert rows[0].runner_full_name == "Núñez, Ana" and rows[0]["count"] is None
    assert rows[1].runner_full_name == 'Bo "B" Lee'
    typed = read_csv(spark, str(path), "runner_full_name string, count bigint", encoding="ISO-8859-1")
    assert sorted(r["count"] for r in typed.collect() if r["count"] is not None) == [7]


def test_whole_numbers_and_windows_text(spark, tmp_path):
    # Made-up file: ids in scientific notation, a fraction where a count belongs, Windows quotes.
    path = tmp_path / "box.csv"
    path.write_bytes("game_id,so,note\n1e+05,3,“Núñez” – 5 €\n 7 ,1.5,x\n".encode("cp1252"))
    for encoding in ("windows-1252", "CP1252"):
        rows = read_csv(spark, str(path), "game_id bigint, so int, note string", encoding=encoding).collect()
        assert [tuple(r) for r in rows] == [(100000, 3, "“Núñez” – 5 €"), (7, None, "x")]


def test_read_many_takes_any_file_name(spark, tmp_path):
    keys = ["Ana Núñez", "a+b", "100%"]
    for key in keys:
        (tmp_path / f"{key}.csv").write_text(f"x\n{len(key)}\n")
    found = read_many(spark, str(tmp_path / "{key}.csv"), keys, "player", "x int").collect()
    assert {r["player"]: r["x"] for r in found} == {key: len(key) for key in keys}


def test_report_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (12345.0,), (None,)], "x double")
    assert [r[0] for r in df.select(format_measure("x", 0)).collect()] == ["0", "2", "2", "12345", None]


def test_read_many_tags_each_file(spark, tmp_path):
    for key, n in (("a", 1), ("b", 2)):
        (tmp_path / f"p_{key}.csv").write_text("x,y\n" + "".join(f"{i},{key}\n" for i in range(n)))
    df = read_many(spark, str(tmp_path / "p_{key}.csv"), ["a", "b"], "player")
    got = sorted((r.player, r.y) for r in df.collect())
    assert got == [("a", "a"), ("b", "b"), ("b", "b")]


def test_tidy_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`_c0` int, `Lead Distance.Gained` int")
    assert tidy_headers(df).columns == ["row_index", "lead_distance_gained"]


def test_latest_one_matches_a_sorted_pick(spark):
    import datetime as dt
    import random

    from fieldbook.operators.dedup import latest_one

    # Made-up rows: one hot key, null keys, null stamps, tied stamps and null values.
    rnd = random.Random(7)
    stamps = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2023, 12, 31, 23, 59, 59)]
    rows = []
    for i in range(400):
        key = 1 if i % 3 == 0 else rnd.choice([None, 2, 3, 4, 5, 6])
        rows.append((key, rnd.choice(stamps), rnd.choice([None, "a", "b"]), rnd.choice([None, 1.5, -2.0, 0.0])))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, s string, x double")

    def by_key(r):
        return (r[0] is not None, r[0] or 0)

    got = sorted((tuple(r) for r in latest_one(df, ["k"], "ts").collect()), key=by_key)

    def order(r):
        # latest stamp first (nulls last), then the smallest row with nulls first
        return (r[1] is None, -(r[1] - dt.datetime(1970, 1, 1)).total_seconds() if r[1] else 0,
                (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or 0.0))

    want = {}
    for r in sorted(rows, key=order):
        want.setdefault(r[0], r)
    assert got == sorted(want.values(), key=by_key)
