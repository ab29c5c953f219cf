"""Publishing tables so readers never see a half-written folder.

Each publish writes a new version folder beside the earlier ones and then
replaces one small pointer file that names the current version. Writing the
pointer is a single-file overwrite, which readers see either before or after,
never half done; a rerun therefore replaces the published result atomically,
and an interrupted run leaves the previous version current. Old versions are
left for the storage's retention rules; nothing is deleted here.

The pointer goes through the Hadoop file system of the session, so the same
code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldbook.sources.csv import WINDOWS_NAMES, windows_text

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_name() -> str:
    return f"v{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def set_current(spark: SparkSession, root: str, version: str) -> None:
    """Point ``root`` at ``version`` (one line of text): the new pointer is written beside the old one and renamed over it."""
    fs, path = _fs(spark, f"{root}/{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(path, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), context._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(path), fs.makeQualified(_fs(spark, f"{root}/{POINTER}")[1]), options)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version ``root`` points at, or None before the first publish."""
    fs, path = _fs(spark, f"{root}/{POINTER}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return (reader.readLine() or "").strip() or None
    finally:
        stream.close()


def current_path(spark: SparkSession, root: str) -> str | None:
    version = current_version(spark, root)
    return f"{root}/{version}" if version else None


def publish_csv(df: DataFrame, root: str, encoding: str = "UTF-8") -> int:
    """Write ``df`` as headered CSV ('NA' for null) in a new version of ``root``.

    ``encoding`` is Windows-1252 or any charset that Spark's writer knows;
    characters that the charset lacks become question marks. Fields holding the
    separator or a quote are quoted, quotes doubled, and blanks kept. Returns the
    number of rows written, counted from the written files.
    """
    spark = df.sparkSession
    version = new_version_name()
    path = f"{root}/{version}"
    if encoding.lower() in WINDOWS_NAMES:
        encoding, df = "ISO-8859-1", windows_text(df)
    options = {"header": True, "nullValue": "NA", "encoding": encoding, "escape": '"'}
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**options, **blanks).mode("errorifexists").csv(path)
    written = spark.read.options(**options, multiLine=True).csv(path).count()
    set_current(spark, root, version)
    return written


def publish_parquet(df: DataFrame, root: str, version: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet in a version folder of ``root`` and make it current.

    With an explicit ``version`` (for example derived from a streaming batch
    id) a rerun of the same step writes the same folder again, so retrying a
    failed step is safe. Returns the version folder.
    """
    version = version or new_version_name()
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = f"{root}/{version}"
    writer.parquet(path)
    set_current(df.sparkSession, root, version)
    return path
