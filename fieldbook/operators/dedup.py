"""Keeping the right copy of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_rows(df: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Rows whose ``stamp`` equals the latest stamp of their key; exact copies once.

    A null stamp counts as the earliest, so it survives only when every row of
    the key is null-stamped. Distinct rows that share the latest stamp all stay.
    Null keys group together.

    No step gathers a key's rows in one task: the latest stamp per key is an
    aggregation combined map-side, the rows meet it in a join whose hot keys
    adaptive execution splits over several tasks (or a broadcast when the
    per-key table is measured small), and the final distinct also combines
    map-side, so a key delivered millions of times costs a few partial rows.
    """
    latest = df.groupBy(*keys).agg(F.max(stamp).alias("_latest"))
    latest = latest.select(*[F.col(k).alias(f"_latest_{k}") for k in keys], "_latest")
    same_key = [F.col(k).eqNullSafe(F.col(f"_latest_{k}")) for k in keys]
    kept = df.join(latest, same_key, "inner").where(F.col(stamp).eqNullSafe(F.col("_latest")))
    return kept.select(*df.columns).dropDuplicates()


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row whose key occurs more than once; null keys group together.

    Unlike ``dropDuplicates``, no copy of a repeated key survives. Written as
    one aggregation so the count is combined map-side: a key that repeats
    millions of times reaches the reducer as a few partial counts, not as
    millions of rows.
    """
    others = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*others)).alias("_row"),
    )
    return grouped.where(F.col("_n") == 1).select(*keys, "_row.*").select(*df.columns)


def _descending_key(df: DataFrame, col: str) -> Column:
    """A column that sorts ascending in the order of ``col`` descending (for timestamps and numbers)."""
    kind = df.schema[col].dataType
    c = F.col(col)
    if isinstance(kind, T.TimestampNTZType):
        return -(c - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    if isinstance(kind, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(kind, T.DateType):
        return -F.unix_date(c)
    if isinstance(kind, T.NumericType):
        return -c
    raise TypeError(f"cannot order by {col} of type {kind.simpleString()}")


def latest_one(df: DataFrame, keys: Sequence[str], stamp: str) -> DataFrame:
    """Exactly one row per key: the latest ``stamp`` (nulls last), ties broken by
    the smallest whole row (nulls first, columns in table order).

    Written as one aggregation, the minimum of a struct that sorts in that
    order, rather than a row number over a window: the minimum is combined
    map-side, so a key repeated millions of times crosses the shuffle as one
    partial row per map task instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order = F.struct(
        F.col(stamp).isNull().alias("_stamp_missing"),
        _descending_key(df, stamp).alias("_stamp_desc"),
        *[F.col(c).alias(c) for c in others],
    )
    picked = df.groupBy(*keys).agg(F.min(order).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in others]).select(*df.columns)
