"""Live tables: the current plays table and per-pitcher pitch counts, kept up to date.

Play deliveries (first sends and corrections) and pitch rows arrive over
time. A batch load and a Structured Streaming query share the same per-batch
step: validate, quarantine bad rows with a reason, and upsert the good rows
into a keyed table (see ``fieldbook.streaming.upserts``). Because that step is
idempotent, a restarted stream that replays its last micro-batch neither
loses nor double counts anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldbook.plans.football import PLAY_KEYS
from fieldbook.session import checkpoint_root, work_folder
from fieldbook.sources.tables import SCHEMAS, table_path
from fieldbook.streaming.upserts import (
    BUCKET,
    BucketedTable,
    PartitionedTable,
    bucket_of,
    latest_one,
    quarantine,
    run_stream,
    split_valid,
)

PLAY_SEASONS = (1999, 2030)
LIVE_PLAY_COLUMNS = ("game_id", "play_id", "season", "epa", "play_type", "fourth_down_converted", "updated_at")
PITCH_STATE_COLUMNS = ("pitch_uid", "pitcher", "game_date", "events", "ingested_at")
STRIKEOUT = "strikeout"


# --- plays -------------------------------------------------------------------------------------


def play_problem() -> F.Column:
    """Why a play row cannot be loaded, or null when it can."""
    season = F.col("season")
    return (
        F.when(F.col("game_id").isNull(), "null game_id")
        .when(F.col("play_id").isNull(), "null play_id")
        .when(season.isNull(), "null season")
        .when(F.col("week").isNull(), "null week")
        .when(F.col("updated_at").isNull(), "null updated_at")
        .when(~season.between(*PLAY_SEASONS), "season outside 1999-2030")
    )


def plays_table(root: str) -> PartitionedTable:
    """Current plays keyed by (game_id, play_id), partitioned by season and week:
    a correction of one game rewrites that week alone."""
    return PartitionedTable(f"{root}/current", SCHEMAS["plays"], ("season", "week"))


def load_seasons(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """The current plays of some seasons; folders of other seasons are not read."""
    return plays_table(root).read(spark).where(F.col("season").between(first, last))


def load_plays(delivery: DataFrame, root: str, batch: int | str) -> None:
    """Validate one delivery of plays and upsert it into the current plays table under ``root``."""
    good, bad = split_valid(delivery, play_problem())
    quarantine(bad, f"{root}/quarantine", batch)
    plays_table(root).upsert_latest(good, PLAY_KEYS, "updated_at")


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """(folder, file pattern) to stream a Parquet table from, which may be one file or a folder of parts."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return path, "*.parquet"
    return place.getParent().toString(), place.getName()


def stream_plays(spark: SparkSession, source_dir: str, file_glob: str, root: str, checkpoint: str,
                 files_per_batch: int | None = None):
    """Run the play upsert stream over the Parquet files of ``source_dir`` matching ``file_glob``."""
    reader = spark.readStream.schema(SCHEMAS["plays"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return run_stream(
        reader.parquet(source_dir),
        lambda df, batch_id: load_plays(df, root, batch_id),
        checkpoint,
    )


# --- pitch counts ------------------------------------------------------------------------------


def pitch_state_table(root: str, buckets: int = 64) -> BucketedTable:
    schema = StructType([SCHEMAS["pitch_events"][c] for c in PITCH_STATE_COLUMNS])
    return BucketedTable(f"{root}/pitches", schema, ["pitch_uid"], buckets)


def counts_table(root: str, buckets: int = 64) -> BucketedTable:
    schema = StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": "pitcher", "type": "long", "nullable": True, "metadata": {}},
                {"name": "game_date", "type": "date", "nullable": True, "metadata": {}},
                {"name": "pitches", "type": "long", "nullable": True, "metadata": {}},
                {"name": "strikeouts", "type": "long", "nullable": True, "metadata": {}},
                {"name": "last_ingested_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            ],
        }
    )
    return BucketedTable(f"{root}/counts", schema, ["pitcher"], buckets, keys=["pitcher", "game_date"])


def group_counts(pitches: DataFrame) -> DataFrame:
    """Pitches, strikeouts and latest arrival per pitcher and game day (one row per pitch)."""
    return pitches.groupBy("pitcher", "game_date").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count_if(F.col("events") == STRIKEOUT).alias("strikeouts"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def apply_pitch_batch(delivery: DataFrame, root: str, buckets: int = 64) -> None:
    """Fold one batch of pitch rows into the per-pitch state and the per-group counts.

    A pitch seen again keeps only its latest row; the groups it left or
    joined are recounted from the per-pitch state, so counts never drift. The
    counts are written before the state: a batch that stops anywhere and runs
    again still finds the groups that its pitches left.
    """
    spark = delivery.sparkSession
    checkpoint_root(spark)
    state = pitch_state_table(root, buckets)
    counts = counts_table(root, buckets)
    incoming = delivery.where(F.col("pitch_uid").isNotNull()).select(*PITCH_STATE_COLUMNS)
    incoming = incoming.withColumn(BUCKET, bucket_of(["pitch_uid"], buckets))
    stored = state.read_buckets(spark, incoming.select(BUCKET).distinct())
    previous = stored.join(incoming.select("pitch_uid").distinct(), "pitch_uid", "left_semi")
    affected = (
        previous.select("pitcher", "game_date").unionByName(incoming.select("pitcher", "game_date")).distinct()
    ).checkpoint(eager=True)
    merged = latest_one(stored.unionByName(incoming), ["pitch_uid"], "ingested_at").checkpoint(eager=True)
    others = state.read(spark).join(merged.select("pitch_uid"), "pitch_uid", "left_anti")
    pitches = others.unionByName(merged.drop(BUCKET))

    # A group that lost its last pitch stays as a row with 0: a bucket without rows would not be rewritten.
    recounted = affected.join(
        group_counts(pitches.join(affected, ["pitcher", "game_date"], "left_semi")), ["pitcher", "game_date"], "left"
    ).fillna(0, ["pitches", "strikeouts"])
    recounted = recounted.withColumn(BUCKET, bucket_of(["pitcher"], buckets))
    touched = affected.select(bucket_of(["pitcher"], buckets).alias(BUCKET)).distinct()
    kept = counts.read_buckets(spark, touched).join(affected, ["pitcher", "game_date"], "left_anti")
    counts.replace_buckets(kept.unionByName(recounted))
    state.replace_buckets(merged)


def current_counts(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """The counts of all groups that have pitches."""
    return counts_table(root, buckets).read(spark).where("pitches > 0")


def stream_pitch_counts(spark: SparkSession, source_dir: str, file_glob: str, root: str, checkpoint: str,
                        files_per_batch: int | None = None, buckets: int = 64):
    reader = spark.readStream.schema(SCHEMAS["pitch_events"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return run_stream(
        reader.parquet(source_dir),
        lambda df, batch_id: apply_pitch_batch(df, root, buckets),
        checkpoint,
    )


# --- jobs ----------------------------------------------------------------------------------------


def plays_merge_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate all play deliveries and upsert them into a new current plays table."""
    root = work_folder(spark, "plays-current")
    plays = spark.read.schema(SCHEMAS["plays"]).parquet(table_path(base_dir, "plays"))
    load_plays(plays, root, "full-load")
    return plays_table(root).read(spark)


def live_play_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the play deliveries into a current plays table and return its final state."""
    root = work_folder(spark, "plays-live")
    stream_plays(spark, *table_files(spark, table_path(base_dir, "plays")), root, f"{root}/_checkpoint")
    return plays_table(root).read(spark).select(*LIVE_PLAY_COLUMNS)


def live_pitch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream pitch rows into per-pitcher, per-day counts and return the final counts table."""
    root = work_folder(spark, "pitch-counts")
    stream_pitch_counts(spark, *table_files(spark, table_path(base_dir, "pitch_events")), root, f"{root}/_checkpoint")
    return current_counts(spark, root)


# --- reference SQL (DuckDB, over views named after the tables) --------------------------------

PLAYS_MERGE_CURRENT_SQL = """
SELECT DISTINCT * EXCLUDE (_latest) FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY game_id, play_id) AS _latest FROM plays
  WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND updated_at IS NOT NULL
    AND season BETWEEN 1999 AND 2030)
WHERE updated_at = _latest
"""

LIVE_PLAY_UPSERTS_SQL = f"""
SELECT game_id, play_id, season, epa, play_type, fourth_down_converted, updated_at
FROM ({PLAYS_MERGE_CURRENT_SQL})
"""

LIVE_PITCH_COUNTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT pitch_uid, pitcher, game_date, events, ingested_at,
           row_number() OVER (PARTITION BY pitch_uid ORDER BY ingested_at DESC NULLS LAST,
                              pitcher NULLS FIRST, game_date NULLS FIRST, events NULLS FIRST) AS rn
    FROM pitch_events WHERE pitch_uid IS NOT NULL)
  WHERE rn = 1)
SELECT pitcher, game_date, count(*) AS pitches, count(*) FILTER (WHERE events = 'strikeout') AS strikeouts,
       max(ingested_at) AS last_ingested_at
FROM latest GROUP BY ALL
"""
