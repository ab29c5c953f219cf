"""Keyed tables updated in place from deliveries: batch loads and stream micro-batches.

A current table is Parquet, cut into folders: by columns such as season and
week, or by hash buckets of (part of) its key. An upsert reads only the folders
that the delivery touches, merges them with the delivery and writes them to a
new version folder. Then one small pointer file,
which says in which version each folder's current rows are, is replaced by a
rename. A job that stops anywhere leaves the old rows or the new ones, never
less; untouched folders are not rewritten. Replaced versions stay for the
storage's retention rules. A table has one writer at a time.

Every merge here is idempotent and order-free (keep the rows with the latest
stamp per key, exact copies once; counts are recomputed from the merged rows,
not incremented), so replaying a delivery or a micro-batch after a failure
leaves the table as if it had been applied once. Structured Streaming's
checkpoint records which micro-batches are done; a batch that was running
when the job stopped is replayed on restart and merges to the same result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fieldbook.operators.dedup import latest_one, latest_rows
from fieldbook.sources.publish import current_version, new_version_name, set_current

BUCKET, VERSION = "_bucket", "_version"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _buckets_in(spark: SparkSession, path: str) -> list[int]:
    """The buckets that a version folder holds."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [file.getPath().getName() for file in files]
    return [int(name.removeprefix(f"{BUCKET}=")) for name in names if name.startswith(f"{BUCKET}=")]


class BucketedTable:
    """A Parquet table at ``root`` keyed by ``keys``, cut into hash buckets of ``bucket_keys``.

    ``bucket_keys`` must be a subset of ``keys`` (the default is all of
    them), so every row of one key always lies in the same bucket.
    """

    def __init__(
        self,
        root: str,
        schema: StructType,
        bucket_keys: Sequence[str],
        buckets: int = 64,
        keys: Sequence[str] | None = None,
    ):
        self.root = root
        self.schema = schema
        self.bucket_keys = tuple(bucket_keys)
        self.keys = tuple(keys) if keys is not None else self.bucket_keys
        if not set(self.bucket_keys) <= set(self.keys):
            raise ValueError("bucket keys must be part of the row key")
        self.buckets = buckets
        self.stored_schema = StructType([*schema.fields, StructField(BUCKET, IntegerType())])

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        """The version that holds each bucket's current rows."""
        return {int(bucket): version for bucket, version in json.loads(current_version(spark, self.root) or "{}").items()}

    def _scan(self, spark: SparkSession, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.stored_schema)
        paths = [f"{self.root}/{VERSION}={version}/{BUCKET}={bucket}" for bucket, version in sorted(versions.items())]
        found = spark.read.schema(self.stored_schema).option("basePath", self.root).parquet(*paths)
        return found.select(*self.stored_schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table in its declared column order (empty before the first write)."""
        return self._scan(spark, self._versions(spark)).select(*self.schema.names)

    def read_buckets(self, spark: SparkSession, touched: DataFrame) -> DataFrame:
        """Stored rows of the buckets listed in ``touched`` (one column, ``_bucket``).

        The bucket ids are brought to the driver (at most ``buckets`` small
        integers, whatever the data size), so only those folders are read.
        """
        ids = {r[BUCKET] for r in touched.select(BUCKET).distinct().collect()}
        return self._scan(spark, {b: version for b, version in self._versions(spark).items() if b in ids})

    def replace_buckets(self, merged: DataFrame) -> None:
        """Make ``merged`` (which carries ``_bucket``) the current rows of the buckets it covers.

        Rebalancing writes few files per bucket and splits a large bucket over several tasks.
        """
        spark, version = merged.sparkSession, new_version_name()
        path = f"{self.root}/{VERSION}={version}"
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        set_current(spark, self.root, json.dumps(self._versions(spark) | dict.fromkeys(_buckets_in(spark, path), version)))


class PartitionedTable:
    """A Parquet table at ``root``, cut into folders by columns that a row never changes, as season and week.

    A delivery reads and rewrites only the partitions that it touches, so its
    footprint follows its own size and not the table's. Readers filter on the
    partition columns and Spark leaves out the other folders. The columns must
    depend on the key: rows of one key always share a partition.
    """

    def __init__(self, root: str, schema: StructType, by: Sequence[str]):
        self.root, self.schema, self.by = root, schema, tuple(by)

    def _versions(self, spark: SparkSession) -> dict[str, str]:
        """The version that holds each partition folder's current rows."""
        return json.loads(current_version(spark, self.root) or "{}")

    def _scan(self, spark: SparkSession, versions: dict[str, str]) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{VERSION}={version}/{folder}" for folder, version in sorted(versions.items())]
        return spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).select(*self.schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table in its declared column order (empty before the first write)."""
        return self._scan(spark, self._versions(spark))

    def upsert_latest(self, delivery: DataFrame, keys: Sequence[str], stamp: str) -> None:
        """Merge ``delivery``: per key the rows with the latest ``stamp`` stay, copies once.

        The touched partitions are brought to the driver: one short name each.
        """
        spark, version = delivery.sparkSession, new_version_name()
        incoming = delivery.select(*self.schema.names)
        rows = incoming.select(*self.by).distinct().collect()
        touched = ["/".join(f"{name}={row[name]}" for name in self.by) for row in rows]
        versions = self._versions(spark)
        stored = self._scan(spark, {folder: versions[folder] for folder in touched if folder in versions})
        merged = latest_rows(stored.unionByName(incoming), [*keys], stamp)
        merged.hint("rebalance", *self.by).write.partitionBy(*self.by).parquet(f"{self.root}/{VERSION}={version}")
        if touched:
            set_current(spark, self.root, json.dumps(versions | dict.fromkeys(touched, version)))


def quarantine(bad: DataFrame, root: str, batch: int | str) -> None:
    """Write rejected rows with their reason under ``root/batch=<batch>``, replacing a replayed batch."""
    (
        bad.withColumn("batch", F.lit(str(batch)))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("batch")
        .parquet(root)
    )


def split_valid(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``reason``) for a column that is null on good rows."""
    tagged = df.withColumn("_reason", reason)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def run_stream(
    source: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool = True,
):
    """Run ``on_batch`` for every micro-batch of ``source`` with a checkpoint.

    With ``once`` the query processes what is available and stops (the
    scheduled-refresh mode); otherwise it keeps running.
    """
    writer = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
