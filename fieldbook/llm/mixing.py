"""Mix sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, but never more than
``most`` times its own words; what a full source leaves over is shared again
among the others. A document's expected number of copies is its source's
target divided by the source's words. Within a source the documents stand in
order of size, expected copies are summed from the start, one random offset is
added, and a document is emitted once for each whole number that the sum
crosses. In order of size, the words taken miss the target by less than one
document.

The order is a range partitioning by (source, size, id), so a source that holds
most rows spreads over many tasks; positions within a source come from
partition counts, never from one window over the source.

Defined results: a null text or source is a text without words or a source of
its own (last in the order); documents without words count as size 0. Repeated
rows count and are drawn one by one. Reruns over the same rows agree: the
offset is a hash of the source and a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.files import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"


def cycling_weight(cycle: int = 3) -> Column:
    """Weights 1, 2, ... over the sources in code point order, null last, and again from 1."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return ((place - 1) % cycle + 1).cast("double")


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets are ``min(most * source_size, level * weight)`` with the one level
    at which they add up to all words: what is left after cutting sources off
    at their limit and sharing the excess by weight until none is above. The
    windows run over one row per source.
    """
    cap = F.col("source_size") * F.lit(float(most))
    by_ratio = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, behind = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = sources.withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        / F.sum("weight").over(behind),
    )
    fits = F.col("level") * F.col("weight") <= cap
    level = F.min(F.when(fits, F.struct((cap / F.col("weight")).alias("ratio"), "level"))).over(every)["level"]
    return levels.withColumn("common", level).select(
        *sources.columns, F.least(cap, F.coalesce(F.col("common") * F.col("weight"), cap)).alias("target")
    )


def draw_copies(
    spark: SparkSession, sized: DataFrame, weight: Column | None = None, most: float = 3.0, seed: int = 7
) -> DataFrame:
    """Number of copies of each row in the mix.

    ``sized`` holds doc_id, source, size and any further columns, which stay.
    ``weight`` is an expression over one row per source (source, source_size);
    the default cycles through 1, 2, 3. Adds source_size, target and copies.
    """
    sized = stored(spark, sized.withColumn("_row", F.monotonically_increasing_id()), "mix-sizes")
    ordered = sized.repartitionByRange("source", "size", "doc_id", "_row").sortWithinPartitions(
        "source", "size", "doc_id", "_row"
    )
    ordered = stored(spark, ordered.withColumn("_at", F.monotonically_increasing_id()), "mix-order")
    part = F.shiftright("_at", 33).alias("_part")
    runs = ordered.groupBy("source", part).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"), F.sum("size").alias("_size")
    )
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    totals = runs.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(totals.withColumn("weight", cycling_weight() if weight is None else weight), most)
    runs = runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    runs = runs.select(F.col("r.source").alias("_source"), "_part", "_first", "_before", "source_size", "target")

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) + 0.5) / 1024
    place = F.col("_at") - F.col("_first") + F.col("_before")
    copies = F.floor((place + 1) * each + offset) - F.floor(place * each + offset)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("_at", 33) == F.col("_part"))
    drawn = ordered.join(runs, same).withColumn("copies", copies.cast("int"))
    return drawn.drop("_at", "_part", "_first", "_before", "_source", "_row")


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, documents: DataFrame, weight: Column | None = None, most: float = 3.0) -> DataFrame:
    """The mixed corpus: every row as often as it was drawn, with the columns it came with."""
    key, copies, copy = (free_name(documents, name) for name in ("key", "copies", "copy"))
    documents = stored(spark, documents.withColumn(key, F.monotonically_increasing_id()), "mix-input")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.col(key).alias("_key"))
    drawn = draw_copies(spark, sized, weight, most).where("copies > 0").select(F.col("_key").alias(key), F.col("copies").alias(copies))
    mixed = documents.join(drawn, key).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return mixed.drop(key, copy, copies)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed with weights 1, 2, 3, repeating."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    drawn = draw_copies(spark, documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return drawn.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
