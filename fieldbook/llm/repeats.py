"""Remove every byte covered by a long string that occurs elsewhere in the corpus.

A string of ``length`` bytes counts as repeated if it starts at two places, in
one text or in two. Sorting all suffixes of a corpus would answer this, but only
suffixes near repeated text can matter:

1. Every window of ``length`` bytes picks one anchor, the ``GRAM``-byte sequence
   in it with the smallest code. Equal windows pick equal anchors, so windows
   whose anchor occurs once are unique. That leaves little of a corpus.
2. The windows that share an anchor form a context, the bytes they span. Equal
   contexts are counted, wherever they are; what occurs twice is repeated whole.
3. Different contexts of one anchor are compared by sorting their suffixes from
   the anchor on, deep-shallow: multikey quicksort to a shallow depth, then a
   blind trie for each group that still has a common prefix. Classes of equal
   prefixes to the right and equal suffixes to the left of the anchor tell for
   every window whether another context holds it too.

An anchor with very many different contexts (a passage that ends differently
everywhere) would gather in one task; its windows are counted by hash instead,
spread over all tasks, with the same result.

The texts are written once to the shared work folder, in row groups of a fixed
size. The steps read them there, one row group at a time, and exchange codes
only, so what a task holds does not grow with the corpus or its files.

Defined results: texts are UTF-8 bytes; null is an empty text. Matches never cross
texts. Repeated rows repeat each other's text, so both lose it. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
from bisect import insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.files import open_store, stored
from fieldbook.session import work_folder

GRAM = 100
SHALLOW = 24
#: Different contexts that one task sorts, about. An anchor with more of its own has its windows counted by hash.
CONTEXTS_PER_TASK = 20_000
MOST_CONTEXTS = CONTEXTS_PER_TASK
#: Compressed bytes of the texts that a task reads at a time, about.
PART_BYTES = 10 << 20

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_CHUNK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_CHUNK, pow(_BASE, -1, 2**64), np.uint64))
_BYTES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)


def gram_codes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code for the ``size`` bytes from each position on."""
    found = []
    for start in range(0, len(data) - size + 1, _CHUNK - size + 1):
        part = data[start : start + _CHUNK]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[: len(part)])])
        code = (sums[size:] - sums[:-size]) * _INVERSE[: len(part) - size + 1]
        code = (code ^ code >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(code ^ code >> np.uint64(32))
    return np.concatenate(found)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, positions, first windows, last windows) of the anchors of all windows of a text."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    codes = gram_codes(data, GRAM)
    least, size, width = codes >> np.uint64(32) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64), 1, length - GRAM + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return codes[owner[first]].astype(np.int64), owner[first], first, np.append(first[1:], len(owner)) - 1


def texts(folder: str, file: str, group: int) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, text) of one row group of the written corpus."""
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/{file}") as source:
        for batch in pq.ParquetFile(source).iter_batches(batch_size=500, row_groups=[group], columns=["doc_id", "text"]):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield doc_id, text.as_buffer().to_pybytes() if text.is_valid else b""


def written_parts(spark: SparkSession, documents: DataFrame, folder: str, part_bytes: int) -> list[tuple[str, int]]:
    """Write the texts to the folder; (file, row group) of every part."""
    documents.select(F.col("doc_id").cast("long"), "text").write.options(**{"parquet.block.size": part_bytes, "compression": "zstd"}).parquet(folder)
    store, path = open_store(folder)
    names = sorted(f.base_name for f in store.get_file_info(fs.FileSelector(path)) if f.base_name.endswith(".parquet"))

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for file in (x for batch in batches for x in batch.column(0).to_pylist()):
            with store.open_input_file(f"{path}/{file}") as source:
                yield pa.RecordBatch.from_pydict({"file": [file], "groups": pa.array([pq.ParquetFile(source).num_row_groups], pa.int32())})

    files = spark.createDataFrame([(n,) for n in names], "file string").mapInArrow(count_groups, "file string, groups int")
    return [(row["file"], group) for row in files.collect() for group in range(row["groups"])]


def contexts(text: bytes, repeated: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor code, context code, anchor position, first window, last window) where the anchor is repeated."""
    found = anchors(np.frombuffer(text, np.uint8), length)
    if len(found[0]) and len(repeated):
        at = np.minimum(np.searchsorted(repeated, found[0]), len(repeated) - 1)
        for code, place, first, last in zip(*(x[repeated[at] == found[0]].tolist() for x in found)):
            context = xxhash.xxh3_64_intdigest(text[first : last + length], seed=place - first)
            yield code, context - (1 << 63), place, first, last


def blind_order(strings: list[bytes], group: list[int]) -> list[int]:
    """Order strings with long common prefixes by a trie that looks only at bytes where they part."""
    # A node is [depth, sorted bytes, children]; a leaf is a list of equal strings' numbers.
    root: list = [strings[group[0]], [group[0]]]
    tree: list | None = None
    leaf = root[1]
    for number in group[1:]:
        text = strings[number]
        node = tree
        while node is not None:  # blind search: only branching bytes are compared
            byte = text[node[0]] if node[0] < len(text) else -1
            below = node[2].get(byte, next(iter(node[2].values())))
            if isinstance(below, tuple):
                break
            node = below
        near = leaf if tree is None else below[0]
        other = strings[near[0]]
        if text == other:
            near.append(number)
            continue
        low, high = 0, min(len(text), len(other))
        while low < high:  # the first byte where the two part
            middle = (low + high + 1) // 2
            low, high = (middle, high) if text[low:middle] == other[low:middle] else (low, middle - 1)
        new = ([number],)
        byte, old_byte = (x[low] if low < len(x) else -1 for x in (text, other))
        parent, node = None, tree
        while node is not None and not isinstance(node, tuple) and node[0] < low:
            parent = (node, text[node[0]] if node[0] < len(text) else -1)
            node = node[2][parent[1]]
        if node is not None and not isinstance(node, tuple) and node[0] == low:
            insort(node[1], byte)
            node[2][byte] = new
            continue
        below = (leaf,) if tree is None else node
        made = [low, sorted((byte, old_byte)), {byte: new, old_byte: below}]
        if parent is None:
            tree = made
        else:
            parent[0][2][parent[1]] = made
    order: list[int] = []
    stack: list = [(leaf,) if tree is None else tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            order += node[0]
        else:
            stack += [node[2][byte] for byte in reversed(node[1])]
    return order


def suffix_order(strings: list[bytes]) -> np.ndarray:
    """Sorted order of the strings: multikey quicksort down to ``SHALLOW`` bytes, then blind tries."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)] if strings else []
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            order += group
        elif depth >= SHALLOW:
            order += blind_order(strings, group)
        else:
            keys = [strings[i][depth : depth + 8] for i in group]
            pivot = keys[len(keys) // 2]
            less, more = [i for i, k in zip(group, keys) if k < pivot], [i for i, k in zip(group, keys) if k > pivot]
            same = [i for i, k in zip(group, keys) if k == pivot]
            deeper = depth + 8 if len(pivot) == 8 else SHALLOW
            stack += [(g, d) for g, d in ((more, depth), (same, deeper), (less, depth)) if g]
    return np.array(order, np.int64)


def common_prefixes(strings: list[bytes], order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each string in order shares with the one before it."""
    width = max(map(len, strings)) + 1
    table = np.zeros((len(strings), width), np.int16)
    for row, number in enumerate(order):
        text = strings[number]
        table[row, : len(text)] = np.frombuffer(text, np.uint8)
        table[row, len(text) :] = -1 - row % 2  # ends differ from each other and from all bytes
    return np.append(0, (table[1:] != table[:-1]).argmax(axis=1))


def repeated_windows(context: list[bytes], place: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """For each context and each distance from window start to anchor: does the window occur elsewhere?"""
    width = length - GRAM + 1
    right = [text[at:] for text, at in zip(context, place)]
    left = [text[:at][::-1] for text, at in zip(context, place)]
    ranks = []
    for strings in (right, left):
        order = suffix_order(strings)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        ranks.append((rank, common_prefixes(strings, order)))
    last = np.array([len(text) for text in context]) - length  # distance of the last window from the first
    found = np.zeros((len(context), width), bool)
    for distance in range(width):
        own = np.flatnonzero((distance <= place) & (distance >= place - last))
        classes = [np.cumsum(shared < least)[rank[own]] for (rank, shared), least in zip(ranks, (length - distance, distance))]
        _, which, times = np.unique(classes[0] * (len(context) + 1) + classes[1], return_inverse=True, return_counts=True)
        found[own, distance] = (times[which] > 1) | (count[own] > 1)
    return found


def spans_of(covered: np.ndarray) -> np.ndarray:
    """(start, end) of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))).reshape(-1, 2)


def without_repeats(
    spark: SparkSession, documents: DataFrame, finish: Callable[[bytes, np.ndarray], tuple], schema: str, length: int = 200,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """One row per document: doc_id and what ``finish(text, removed spans)`` returns, in the given schema."""
    folder = f"{work_folder(spark, 'repeats')}/texts"
    places = written_parts(spark, documents, folder, part_bytes)
    parts = spark.createDataFrame([(i,) for i in range(len(places))], "part int").repartition(max(len(places), 1), "part")

    def by_part(table: DataFrame) -> GroupedData:
        # A stated number of partitions keeps Spark from merging parts, which are few rows but much work.
        return table.repartition(max(len(places), 1), "part").groupBy("part")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (x for batch in batches for x in batch.column(0).to_pylist()):
            codes = [anchors(np.frombuffer(text, np.uint8), length)[0] for _, text in texts(folder, *places[number])]
            unique, times = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
            for at in range(0, len(unique), 100_000):
                some = unique[at : at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), number, np.int32)), pa.array(some), pa.array(times[at : at + 100_000])],
                    ["part", "anchor", "n"],
                )

    def find_contexts(table: pa.Table) -> pa.Table:
        number, repeated = table.column("part")[0].as_py(), np.sort(table.column("anchor").to_numpy())
        seen: dict[int, list] = {}
        for _, text in texts(folder, *places[number]):
            for code, context, place, first, last in contexts(text, repeated, length):
                if context in seen:
                    seen[context][-1] += 1
                else:
                    seen[context] = [code, place - first, text[first : last + length], 1]
        rows = zip(*seen.values()) if seen else [[], [], [], []]
        code, place, content, n = map(list, rows)
        return pa.table(
            {
                "part": pa.array([number] * len(n), pa.int32()), "anchor": pa.array(code, pa.int64()), "context": pa.array(list(seen), pa.int64()),
                "place": pa.array(place, pa.int64()), "content": pa.array(content, pa.binary()), "n": pa.array(n, pa.int64()),
            }
        )

    def sort_contexts(table: pa.Table) -> pa.Table:
        found = repeated_windows(
            [x.as_buffer().to_pybytes() for x in table.column("content").combine_chunks()], table.column("place").to_numpy(), table.column("n").to_numpy(), length
        )
        some = found.any(axis=1)
        bits = [row.tobytes() for row in np.packbits(found[some], axis=1)]
        return pa.table({"context": table.column("context").filter(pa.array(some)), "bits": pa.array(bits, pa.binary())})

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for context, place, content, n in zip(*(batch.column(i).to_pylist() for i in range(4))):
                codes = gram_codes(np.frombuffer(content, np.uint8), length).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), context)), pa.array(place - np.arange(len(codes))), pa.array(codes), pa.array(np.full(len(codes), n))],
                    ["context", "distance", "code", "n"],
                )

    def cut(table: pa.Table) -> pa.Table:
        number, known = table.column("part")[0].as_py(), table.filter(table.column("context").is_valid())
        bits = dict(zip(known.column("context").to_pylist(), known.column("bits").to_pylist()))
        repeated = np.unique(known.column("anchor").to_numpy())
        rows = []
        for doc_id, text in texts(folder, *places[number]):
            edges = np.zeros(len(text) + 1, np.int64)
            for _, context, place, _, _ in contexts(text, repeated, length):
                if context in bits:
                    starts = place - np.flatnonzero(np.unpackbits(np.frombuffer(bits[context], np.uint8)))
                    edges[starts] += 1
                    edges[starts + length] -= 1
            rows.append((doc_id, *finish(text, spans_of(np.cumsum(edges[:-1]) > 0))))
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], names=result.names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    result = StructType.fromDDL(f"doc_id long, {schema}")
    kinds = to_arrow_schema(result).types
    by_anchor = Window.partitionBy("anchor")
    found = parts.mapInArrow(find_anchors, "part int, anchor long, n long")
    repeated = found.withColumn("n", F.sum("n").over(by_anchor)).where("n > 1").select("part", "anchor")
    shape = "part int, anchor long, context long, place long, content binary, n long"
    held = stored(spark, by_part(repeated).applyInArrow(find_contexts, shape), "contexts")

    distinct = held.groupBy("anchor", "context").agg(F.first("place").alias("place"), F.first("content").alias("content"), F.sum("n").alias("n"))
    variety = distinct.groupBy("anchor").agg(F.count("*").alias("variety"))
    distinct = stored(spark, distinct.join(variety, "anchor"), "distinct-contexts")
    tasks = distinct.count() // CONTEXTS_PER_TASK + spark.sparkContext.defaultParallelism
    few = distinct.where(F.col("variety") <= MOST_CONTEXTS).withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    marks = few.groupBy("task").applyInArrow(sort_contexts, "context long, bits binary")
    windows = distinct.where(F.col("variety") > MOST_CONTEXTS).select("context", "place", "content", "n")
    windows = windows.mapInArrow(list_windows, "context long, distance long, code long, n long")
    twice = windows.groupBy("code").agg(F.sum("n").alias("times")).where("times > 1").select("code")
    hot = windows.join(twice, "code").groupBy("context").agg(F.collect_list("distance").alias("distances"))
    digits = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(-(-(length - GRAM + 1) // 8) * 8 - 1)), lambda i: F.array_contains("distances", i.cast("long")).cast("int")), "")
    hot = hot.select("context", F.unhex(F.array_join(F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(8)), lambda i: F.lpad(F.conv(F.substr(digits, i, F.lit(8)), 2, 16), 2, "0")), "")).alias("bits"))
    marked = held.select("part", "anchor", "context").join(marks.union(hot), "context").select("part", "anchor", "context", "bits")
    every = parts.select("part", F.lit(None).cast("long").alias("anchor"), F.lit(None).cast("long").alias("context"), F.lit(None).cast("binary").alias("bits"))
    return by_part(marked.union(every)).applyInArrow(cut, result)


def kept_bytes(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the removed spans."""
    ends = [0, *removed.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))


def cleaned(spark: SparkSession, documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, the bytes that stay, and the removed spans as start and end offsets in turn."""
    return without_repeats(
        spark, documents, lambda text, removed: (kept_bytes(text, removed), removed.ravel().tolist()), "kept binary, removed array<long>", length
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is covered by repeated strings of 200 bytes, and a checksum of the rest."""

    def measure(text: bytes, removed: np.ndarray) -> tuple:
        size = int((removed[:, 1] - removed[:, 0]).sum())
        return len(text), size, len(removed), hashlib.sha256(kept_bytes(text, removed)).hexdigest()

    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_repeats(spark, documents, measure, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
