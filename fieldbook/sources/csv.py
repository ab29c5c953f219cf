"""CSV in: headered, quoted files with 'NA' as null, in any common charset.

Spark's own CSV reader does the parsing on the executors; these helpers fix
the conventions the input files use and give every table tidy column names.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

INDEX_COLUMN = "row_index"

# Windows-1252 is Latin-1 with printable characters at most of the bytes 0x80 to 0x9f.
WINDOWS_NAMES = ("windows-1252", "cp1252")
WINDOWS_CHARS = {chr(b): bytes([b]).decode("cp1252") for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")}


def tidy_name(name: str) -> str:
    """Lower case, runs of other characters as one underscore: 'Target.Base' -> 'target_base'."""
    out = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return out or INDEX_COLUMN


def tidy_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``tidy_name``; an unnamed first column (a written row index) becomes row_index."""
    names = []
    for i, c in enumerate(df.columns):
        unnamed = c == "" or (i == 0 and re.fullmatch(r"_c0|Unnamed: 0|\.\.\.1", c) is not None)
        names.append(INDEX_COLUMN if unnamed else tidy_name(c))
    return df.toDF(*names)


def windows_text(df: DataFrame) -> DataFrame:
    """Text whose Latin-1 bytes are the Windows-1252 bytes of the given text, for writers that only know Latin-1."""
    latin, real = "".join(WINDOWS_CHARS), "".join(WINDOWS_CHARS.values())
    texts = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.translate(c, real + latin, latin + "?" * len(latin)) for c in texts})


def typed(df: DataFrame, schema: StructType | str) -> list[Column]:
    """Text columns cast to the schema's types; bad text is null, and whole numbers may be written as 1e+05."""
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = []
    for field in target.fields:
        value = df[field.name]
        if isinstance(field.dataType, IntegralType):
            number = F.trim(value).try_cast("decimal(38,10)")
            value = F.when(number == F.floor(number), number)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return columns


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    null_value: str = "NA",
) -> DataFrame:
    """Read headered CSV: quoted fields, ``null_value`` as null.

    ``encoding`` is Windows-1252 or any charset that Spark's reader knows.

    With a ``schema`` (in tidy names) the file's header only names columns and
    types come from the schema; without one every column is text, so nothing
    is guessed from a sample.
    """
    windows = encoding.lower() in WINDOWS_NAMES
    reader = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("encoding", "ISO-8859-1" if windows else encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )
    raw = tidy_headers(reader.csv(path))
    if windows:
        latin, real = "".join(WINDOWS_CHARS), "".join(WINDOWS_CHARS.values())
        raw = raw.withColumns({c: F.translate(c, latin, real) for c in raw.columns})
    return raw if schema is None else raw.select(*typed(raw, schema))


def read_many(
    spark: SparkSession,
    template: str,
    keys: Sequence[str],
    key_name: str = "key",
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Stack one CSV file per key, named from ``template`` (e.g. 'profiles/{key}.csv').

    All files are read by one scan; each row gets the key of the file it came
    from through the file-path metadata column.
    """
    paths = {template.format(key=k): k for k in keys}
    df = read_csv(spark, list(paths), None, encoding)
    df = df.select("*", F.col("_metadata.file_path").alias("_path"))
    lookup = F.create_map(*[v for p, k in paths.items() for v in (F.lit(p), F.lit(k))])
    # The metadata column writes paths as URLs, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    base = F.regexp_replace(path, r"^file:(//)?", "")
    keyed = df.withColumn(key_name, F.coalesce(lookup[path], lookup[base])).drop("_path")
    return keyed if schema is None else keyed.select(key_name, *typed(keyed, schema))
