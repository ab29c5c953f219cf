import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldbook.plans import live
from fieldbook.sources.tables import SCHEMAS, table_path
from fieldbook.streaming import upserts
from fieldbook.streaming.upserts import BucketedTable
from tests.compare import assert_matches_sql


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plays(spark, base):
    return spark.read.schema(SCHEMAS["plays"]).parquet(table_path(base, "plays"))


def test_merge_is_order_free_and_replay_safe(spark, odd_dir, tmp_path):
    # Two made-up bad deliveries: a season out of range and a missing stamp.
    bad_rows = _plays(spark, odd_dir).limit(2).withColumns(
        {"season": F.when(F.lit(True), F.lit(1900)), "updated_at": F.lit(None).cast("timestamp_ntz")}
    )
    plays = _plays(spark, odd_dir).unionByName(bad_rows)
    parts = [plays.where(F.pmod(F.xxhash64("game_id", "play_id", "updated_at"), F.lit(3)) == i) for i in range(3)]
    one = str(tmp_path / "one")
    live.load_plays(plays, one, "all")
    many = str(tmp_path / "many")
    for batch, i in enumerate([2, 0, 1, 0]):  # the last delivery repeats an earlier one
        live.load_plays(parts[i], many, batch)
    _same(live.plays_table(one).read(spark), live.plays_table(many).read(spark))
    assert_matches_sql(live.plays_table(many).read(spark), live.PLAYS_MERGE_CURRENT_SQL, odd_dir)
    bad = spark.read.parquet(f"{many}/quarantine")
    assert bad.where("reason IS NULL").count() == 0
    assert bad.select("game_id", "play_id").distinct().count() == 2


def _write_in_arrival_order(df, stamp, folder, files):
    # One window over the whole small test table, only to cut it into arrival-ordered files.
    ordered = df.withColumn("_slot", F.ntile(files).over(Window.orderBy(F.col(stamp).asc_nulls_first(), *df.columns[:2])))
    out = Path(folder)
    out.mkdir(parents=True, exist_ok=True)
    for i in range(1, files + 1):
        one = out / f"_write{i:02d}"
        ordered.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(str(one))
        next(one.glob("part-*.parquet")).rename(out / f"part{i:02d}.parquet")


def test_play_stream_restarts_without_loss(spark, odd_dir, tmp_path):
    src = tmp_path / "src"
    _write_in_arrival_order(_plays(spark, odd_dir), "updated_at", str(tmp_path / "staged"), 4)
    root, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    # First run sees two arrival files, the restarted run the rest.
    src.mkdir()
    for i in (1, 2):
        (tmp_path / "staged" / f"part{i:02d}.parquet").rename(src / f"part{i:02d}.parquet")
    live.stream_plays(spark, str(src), "*.parquet", root, ckpt, files_per_batch=1)
    for i in (3, 4):
        (tmp_path / "staged" / f"part{i:02d}.parquet").rename(src / f"part{i:02d}.parquet")
    live.stream_plays(spark, str(src), "*.parquet", root, ckpt, files_per_batch=1)
    got = live.plays_table(root).read(spark).select(*live.LIVE_PLAY_COLUMNS)
    assert_matches_sql(got, live.LIVE_PLAY_UPSERTS_SQL, odd_dir)


def test_pitch_counts_stream_and_replay(spark, odd_dir, tmp_path):
    pitches = spark.read.schema(SCHEMAS["pitch_events"]).parquet(table_path(odd_dir, "pitch_events"))
    src = str(tmp_path / "src")
    _write_in_arrival_order(pitches, "ingested_at", src, 3)
    root = str(tmp_path / "counts")
    live.stream_pitch_counts(spark, src, "*.parquet", root, str(tmp_path / "ckpt"), files_per_batch=1, buckets=8)
    # A replayed micro-batch (as after a failure mid-commit) changes nothing.
    live.apply_pitch_batch(spark.read.parquet(f"{src}/part02.parquet"), root, buckets=8)
    assert_matches_sql(live.current_counts(spark, root, 8), live.LIVE_PITCH_COUNTS_SQL, odd_dir)


def test_moved_pitch_leaves_its_old_group(spark, tmp_path):
    # Made-up pitches: uid 1 is corrected to another pitcher in a later delivery.
    schema = "pitch_uid bigint, pitcher bigint, game_date date, events string, ingested_at timestamp_ntz"
    first = spark.createDataFrame(
        [(1, 10, None, "strikeout", None), (2, 10, None, None, None)], schema
    ).withColumns({"game_date": F.to_date(F.lit("2023-04-01")), "ingested_at": F.to_timestamp_ntz(F.lit("2023-04-01 10:00:00"))})
    second = first.where("pitch_uid = 1").withColumns(
        {"pitcher": F.lit(11).cast("bigint"), "ingested_at": F.to_timestamp_ntz(F.lit("2023-04-03 10:00:00"))}
    )
    root = str(tmp_path / "t")
    live.apply_pitch_batch(first, root, buckets=4)
    live.apply_pitch_batch(second, root, buckets=4)
    got = {(r.pitcher, r.pitches, r.strikeouts) for r in live.current_counts(spark, root, 4).collect()}
    assert got == {(10, 1, 0), (11, 1, 1)}


def _partition_files(root):
    return {p.relative_to(root): p.stat().st_mtime_ns for p in Path(root).glob("_version=*/season=*/week=*/*.parquet")}


def test_delivery_of_one_game_rewrites_only_its_week(spark, odd_dir, tmp_path):
    plays = _plays(spark, odd_dir)
    root = str(tmp_path / "table")
    live.load_plays(plays, root, "first")
    table = Path(root) / "current"
    before = _partition_files(table)
    game = plays.where(F.col("game_id").isNotNull()).select("game_id").orderBy("game_id").first()["game_id"]
    # A made-up correction of every play of one game, delivered later.
    fix = plays.where(F.col("game_id") == game).withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY"))
    live.load_plays(fix, root, "second")
    after = _partition_files(table)
    changed = {p.parts[1:3] for p in set(before) ^ set(after)}
    changed |= {p.parts[1:3] for p in before if p in after and before[p] != after[p]}
    assert len(changed) == 1
    assert len({p.parts[1:3] for p in before}) > 1
    both = str(tmp_path / "both")
    live.load_plays(plays.unionByName(fix), both, "all")
    _same(live.plays_table(root).read(spark), live.plays_table(both).read(spark))


def test_stop_inside_a_write_keeps_the_stored_rows(spark, odd_dir, tmp_path, monkeypatch):
    plays, root = _plays(spark, odd_dir), str(tmp_path / "table")
    live.load_plays(plays, root, "first")
    whole = live.plays_table(root).read(spark)

    def stopped(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(upserts, "set_current", stopped)
        with pytest.raises(InterruptedError):
            live.load_plays(plays.limit(5), root, "second")
    _same(live.plays_table(root).read(spark), whole)
    live.load_plays(plays.limit(5), root, "second")
    _same(live.plays_table(root).read(spark), whole)


def _folder_copy(spark, base_dir, target, table):
    """The same table as a folder of part files, the way Spark writes it."""
    spark.read.parquet(f"{base_dir}/{table}.parquet").repartition(3).write.parquet(f"{target}/{table}.parquet")


def test_stream_jobs_read_folder_tables(spark, sf0001, tmp_path):
    for table in ("plays", "pitch_events"):
        _folder_copy(spark, sf0001, tmp_path, table)
    for job in (live.live_play_upserts, live.live_pitch_counts):
        whole, parts = job(spark, sf0001), job(spark, str(tmp_path))
        assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_pitch_batch_replayed_after_a_stop_between_writes(spark, tmp_path, monkeypatch):
    """A pitch moves to another pitcher; the job stops after any one of its writes and runs again."""
    schema = SCHEMAS["pitch_events"]

    def batch(pitcher, hour):
        row = dict.fromkeys(schema.names) | {
            "pitch_uid": 1, "pitcher": pitcher, "game_date": dt.date(2024, 5, 1), "ingested_at": dt.datetime(2024, 5, 2, hour)
        }
        return spark.createDataFrame([tuple(row[c] for c in schema.names)], schema)

    replace = BucketedTable.replace_buckets
    for stop_after in (1, 2):
        root = str(tmp_path / str(stop_after))
        live.apply_pitch_batch(batch(10, 1), root, buckets=4)
        writes = []

        def stopping(table, merged):
            replace(table, merged)
            writes.append(table.root)
            if len(writes) == stop_after:
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(BucketedTable, "replace_buckets", stopping)
        with pytest.raises(InterruptedError):
            live.apply_pitch_batch(batch(11, 2), root, buckets=4)
        monkeypatch.setattr(BucketedTable, "replace_buckets", replace)
        live.apply_pitch_batch(batch(11, 2), root, buckets=4)
        assert [(r.pitcher, r.pitches) for r in live.current_counts(spark, root, 4).collect()] == [(11, 1)]
