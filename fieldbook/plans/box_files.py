"""Delivered CSV files of pitching box scores, whose headers differ, as one typed table.

The files arrive as a table of lines in any order. Each line is taken apart by
itself; the header of its file, one small row per file, says which value is
which. Lines that don't fit go to a quarantine with their file, number and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.session import work_folder
from fieldbook.sources.tables import SCHEMAS, read_table

#: A comma and the value behind it; lines are searched with a comma put before them.
VALUE = r',\s*+(?:"(?:[^"]|"")*+"\s*+(?=,|$)|[^,]*+)'
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
REQUIRED = ("game_id", "player")


def _bare(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def line_values(line: Column) -> Column:
    """The values of one CSV line: white space around them and their quotes removed."""

    def value(found: Column) -> Column:
        text = _bare(F.substr(found, F.lit(2)))
        inner = F.replace(F.regexp_extract(text, r'(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"'))
        return F.when(text.rlike(r'(?s)^".*"$'), inner).otherwise(text)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(VALUE), F.lit(0)), value)


def checked_lines(lines: DataFrame) -> DataFrame:
    """All data lines with the columns of ``pitching_lines`` and ``reason``, which is null for good lines."""
    values = lines.select("line_id", "file_name", "line_no", line_values(F.coalesce("line", F.lit(""))).alias("_values"))
    headers = values.where("line_no = 1").groupBy("file_name").agg(
        F.min_by(F.transform("_values", F.lower), "line_id").alias("_names")
    )
    rows = values.where("line_no is distinct from 1").join(headers, "file_name", "left")
    fields = SCHEMAS["pitching_lines"].fields
    texts = {f"_{f.name}": F.get("_values", F.array_position("_names", F.lit(f.name)).cast("int") - 1) for f in fields}
    rows = rows.withColumns({name: F.when(~text.isin("", "NA"), text) for name, text in texts.items()})
    reason = F.when(F.col("_names").isNull(), "no header").when(F.size("_values") != F.size("_names"), "number of values")
    typed = {}
    for field in fields:
        text = F.col(f"_{field.name}")
        if isinstance(field.dataType, T.StringType):
            typed[field.name] = text
            continue
        number = F.when(text.rlike(NUMBER), text)
        if isinstance(field.dataType, T.IntegralType):
            number = number.try_cast("decimal(38,10)")
            number = F.when(number == F.floor(number), number)
        typed[field.name] = number.try_cast(field.dataType)
        reason = reason.when(text.isNotNull() & typed[field.name].isNull(), f"bad {field.name}")
    for name in REQUIRED:
        reason = reason.when(F.col(f"_{name}").isNull(), f"no {name}")
    return rows.select("line_id", "file_name", "line_no", *(c.alias(name) for name, c in typed.items()), reason.alias("reason"))


def load_box_files(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the good lines and the quarantine; both are replaced whole, so a rerun gives the same tables."""
    checked = checked_lines(lines)
    bad = checked.where("reason is not null").select("line_id", "file_name", "line_no", "reason")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    good = checked.where("reason is null").drop("reason")
    good.write.mode("overwrite").parquet(table_dir)
    return lines.sparkSession.read.schema(good.schema).parquet(table_dir)


def box_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all delivered box score files into one typed table."""
    folder = work_folder(spark, "box-files")
    return load_box_files(read_table(spark, base_dir, "box_files"), f"{folder}/lines", f"{folder}/quarantine")
