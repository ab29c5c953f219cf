"""Near-duplicate documents: MinHash with tensored banding, every link confirmed on full sets.

A document is the set of its distinct four-word (or longer) shingles. Two small
collections of ``SIDE`` band values each are made from minhashes; every pair of
one value from either collection is a table key. So ``SIDE ** 2`` tables cost
``2 * SIDE`` bands of minhashes, the square root of what separate tables need.
Values that only one class has are left out before keys are made of them.

Documents with equal sets form a class, and only classes are compared:

1. In each table bucket all classes are compared with the smallest one, on full
   sets. That is one row per class and bucket, never all pairs.
2. Classes that are somewhat alike form groups. Where the links found so far
   leave a group in several components, the members of different components
   are compared in blocks, within tasks, so no link inside a group is missed.

Defined results: letters A-Z count as lower case and only ASCII white space
separates words. A text with fewer words than a shingle is one shingle; null
texts and texts without words have none and are linked with nothing. Repeated
rows are members of their class. A null doc_id never names a component unless
all its rows have none. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.components import components
from fieldbook.llm.files import free_name, stored

#: Band values in each of the two collections, and minhashes in a band.
SIDE, BAND = 9, 2

#: Classes at least this much alike (in percent) belong to one group.
KIN = 30

#: Members of a group that are compared with as many others in one task.
BLOCK = 256

#: Characters that are hashed at once.
CHUNK = 2 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 2**62, (2, 2 * SIDE * BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(CHUNK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(CHUNK, pow(_BASE, -1, 2**64), np.uint64))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly."""
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return codes ^ codes >> np.uint64(32)


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit code for each word of a text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    found = []
    held, size = np.uint64(0), 0  # code and length so far of a word that the next chunk goes on with
    for start in range(0, len(data), CHUNK):
        part = data[start : start + CHUNK]
        space = _SPACE[part]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[: len(part)])])
        codes, lengths = (sums[end] - sums[begin]) * _INVERSE[begin], end - begin
        if size and space[0]:
            codes, lengths = np.append(held, codes), np.append(size, lengths)
        elif size:
            codes[:1] = codes[:1] * np.uint64(pow(_BASE, size, 2**64)) + held
            lengths[0] += size
        size = 0
        if start + CHUNK < len(data) and not space[-1]:
            held, size, codes = codes[-1], int(lengths[-1]), codes[:-1]
        found.append(mix(codes))
    return np.concatenate([np.zeros(0, np.uint64), *found])


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct codes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = word_codes(text)
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_BASE) + words[k : len(words) - size + 1 + k])
    return np.unique(total)


def bands(codes: np.ndarray) -> np.ndarray:
    """``2 * SIDE`` band values of a set."""
    least = np.full(_FACTORS.shape[1], 2**64 - 1, np.uint64)
    for start in range(0, len(codes), 1 << 15):
        part = codes[start : start + (1 << 15), None] * _FACTORS[0] + _FACTORS[1]
        least = np.minimum(least, part.min(axis=0))
    least = least.reshape(-1, BAND)
    value = np.arange(len(least), dtype=np.uint64)
    for k in range(BAND):
        value = mix(value * np.uint64(_BASE) + least[:, k])
    return value


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key, n_shingles, class (a code of the set) and the band values of each row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, classes, values = [], [], []
            for text in batch.column(2):
                codes = shingles(text.as_py(), size)
                counts.append(len(codes))
                classes.append(int((mix(codes + np.uint64(1)).sum() + np.uint64(len(codes))).astype(np.int64)))
                values.append(bands(codes).astype(np.int64) if len(codes) else np.zeros(0, np.int64))
            starts = np.cumsum([0, *map(len, values)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.int64), *values]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(classes, pa.int64())]
                + [pa.ListArray.from_arrays(pa.array(starts), flat)],
                ["doc_id", "text_key", "n_shingles", "class", "bands"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(make, "doc_id long, text_key long, n_shingles long, class long, bands array<long>")


def repeated_bands(classes: DataFrame) -> DataFrame:
    """(class, place, value) of the band values that several classes have; no other value can be part of a shared key."""
    values = classes.select("class", F.posexplode("bands").alias("place", "value"))
    several = values.groupBy("value").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return values.join(several.select("value"), "value").select("class", "place", "value")


def table_keys(values: DataFrame) -> DataFrame:
    """(table_key, class) for every pair of a class's band values from the two collections."""
    one = values.where(F.col("place") < SIDE).select("class", F.col("value").alias("one"))
    other = values.where(F.col("place") >= SIDE).select("class", F.col("value").alias("other"))
    return one.join(other, "class").select(F.xxhash64("one", "other").alias("table_key"), "class")


def full_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(class, codes) for the classes whose text_key is wanted (class, text_key)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [shingles(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], ["class", "codes"])

    rows = documents.select(F.xxhash64("text").alias("text_key"), "text").join(wanted, "text_key")
    sets = rows.select("class", "text").mapInArrow(make, "class long, codes binary")
    return sets.groupBy("class").agg(F.first("codes").alias("codes"))


def likeness(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of intersection and union of two sorted sets."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return shared, len(a) + len(b) - shared


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked) for the pairs that are kin or linked, by their full sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, linked = [], []
            for row, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
                shared, either = likeness(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)))
                if 100 * shared >= KIN * either:
                    rows.append(row)
                    linked.append(100 * shared >= percent * either)
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    one = pairs.join(sets.select(F.col("class").alias("a"), F.col("codes").alias("codes_a")), "a")
    both = one.join(sets.select(F.col("class").alias("b"), F.col("codes").alias("codes_b")), "b")
    return both.select("a", "b", "codes_a", "codes_b").mapInArrow(confirm, "a long, b long, linked boolean")


def links_within(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components of a group; rows are group, component, class, codes, n (members).

    Each task compares two blocks; for a member it returns one link per other component.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    placed = groups.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})

    def search(table: pa.Table) -> pa.Table:
        x, y = table.column("x")[0].as_py(), table.column("y")[0].as_py()
        blocks, classes = table.column("own").to_numpy(), table.column("class").to_numpy()
        parts, codes = table.column("component").to_numpy(), table.column("codes").combine_chunks()
        sets = [np.frombuffer(c.as_buffer(), np.uint64) for c in codes]
        right = np.flatnonzero(blocks == y)
        found = []
        if len(right) and (parts != parts[0]).any():
            sizes = np.array([len(sets[r]) for r in right])
            flat, starts = np.concatenate([sets[r] for r in right]), np.cumsum(sizes) - sizes
            for left in np.flatnonzero(blocks == x):
                own = sets[left]
                at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                shared = np.add.reduceat((own[at] == flat).astype(np.int64), starts)
                near = (100 * shared >= percent * (sizes + len(own) - shared)) & (parts[right] != parts[left])
                _, first = np.unique(parts[right[near]], return_index=True)
                found += [(classes[left], classes[r]) for r in right[near][first]]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return placed.groupBy("group", "x", "y").applyInArrow(search, "a long, b long")


def group_near_duplicates(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key, n_shingles and component_id (the smallest doc_id that links lead to) of every row."""
    rows = stored(spark, sketch(documents, size), "sketches")
    classes = rows.where("n_shingles > 0").groupBy("class")
    classes = stored(
        spark, classes.agg(F.min("doc_id").alias("first_id"), F.first("text_key").alias("text_key"), F.first("bands").alias("bands")), "classes"
    )
    tables = table_keys(stored(spark, repeated_bands(classes), "bands"))
    shared = tables.groupBy("table_key").agg(F.min("class").alias("pivot"), F.max("class").alias("last")).where("pivot < last")
    pairs = tables.join(shared, "table_key").where("class <> pivot").select(F.col("pivot").alias("a"), F.col("class").alias("b"))
    pairs = stored(spark, pairs.distinct(), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "text_key"), "class")
    sets = stored(spark, full_sets(documents, wanted, size), "shingle-sets")
    kin = stored(spark, compare(pairs, sets, percent), "kin")
    links = kin.where("linked").select("a", "b")

    groups = components(spark, kin).select(F.col("node").alias("class"), F.col("component").alias("group"))
    linked = components(spark, links).select(F.col("node").alias("class"), "component")
    members = groups.join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    split = members.groupBy("group").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_groups = members.join(split.where("low < high and n > 2").select("group", "n"), "group").join(sets, "class")
    more = stored(spark, links_within(open_groups, percent), "links")
    if not more.isEmpty():
        linked = components(spark, links.union(more)).select(F.col("node").alias("class"), "component")

    named = classes.select("class", "first_id").join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select("class", "component_id")
    result = rows.drop("bands").join(names, "class", "left")
    return result.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows that stay when one document of each group is kept, with all their columns.

    Rows without words stay. Of rows that repeat the kept document's id and set, one stays.
    """
    row = free_name(documents, "row")
    documents = stored(spark, documents.withColumn(row, F.monotonically_increasing_id()), "dedup-input")
    found = group_near_duplicates(spark, documents.select(F.col(row).alias("doc_id"), "text"), size, percent)
    # Components are formed over row numbers here, so repeated and missing ids make no difference.
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return documents.join(kept, row, "left_semi").drop(row)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document, by four-word shingles and a similarity of 80 %."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = group_near_duplicates(spark, documents, size=4)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    return found.select("doc_id", "n_shingles", "component_id", kept)
