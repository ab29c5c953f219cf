"""Pack documents into as few fixed-size sequences as possible.

The number of pieces of each length is a histogram of at most ``capacity``
rows, whatever the corpus holds. How to fill sequences is a linear program over
configurations (multisets of lengths that fit one sequence): cover the
histogram with as few configurations as possible. It is solved by column
generation: sequences filled to the brim, longest first, give the first solution, and an unbounded knapsack (dynamic
programming over the capacity) finds configurations that are worth more than the
sequence they take, which enter the solution. The knapsack also gives a lower
bound of the number of sequences, which tells when the solution is good enough;
the search also ends when further rounds save next to nothing.
The fractional solution is rounded down and the few pieces left over are placed
best fit, longest first, whole groups of equal sequences at a time, so the
plan's size and time don't grow with the rows.

Pieces find their places by rank: each task numbers its pieces of a length,
partition counts turn that into a rank over the corpus, and the plan maps
(length, rank) to a sequence and an offset. No task ever holds all pieces of a
length.

Defined results: a null or empty text is one piece with the end id alone.
Repeated rows are packed each on its own. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.files import stored
from fieldbook.llm.tokens import encoder, tokenizer_file

#: A sequence's filling, as lengths in descending order, and how many sequences are filled so.
Fillings = list[tuple[tuple[int, ...], int]]


def best_values(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room, the highest total price of lengths (ascending) that fit, and the index of one of them, or -1."""
    value = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        n = fitting[room]
        total = value[room - lengths[:n]] + prices[:n]
        best = int(total.argmax())
        if total[best] > 0:
            chosen[room], value[room] = best, total[best]
    return value, chosen


def full_fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """As many configurations as lengths, which cover the counts with little room left over if sequences can be divided.

    The longest length left is joined by the length, or the two, that fill its sequence and of which most are left.
    Every configuration is used until one of its lengths has run out, which no later one holds. So they are linearly
    independent.
    """
    left = np.zeros(capacity + 1)
    left[list(counts)] = list(counts.values())
    found = []
    while left.any():
        filling = [int(np.flatnonzero(left)[-1])]
        while left[: (room := capacity - sum(filling)) + 1].any():
            short = np.arange(room // 2 + 1)  # 0 stands for a length that fills the room alone
            pairs = np.minimum(left[short], left[room - short])
            pairs[0] = left[room]
            best = int(pairs.argmax())
            filling += [x for x in (room - best, best) if x] if pairs[best] else [int(left[: room + 1].argmax())]
        lengths, each = np.unique(filling, return_counts=True)
        times = left[lengths] / each
        left[lengths] -= each * times.min()
        out = lengths[times <= times.min() * (1 + 1e-9)]
        left[out] = 0
        found += [tuple(sorted(filling, reverse=True)), *((x,) * (capacity // x) for x in out[1:].tolist())]
    return found


def enter(inverse: np.ndarray, change: np.ndarray, out: int) -> None:
    """Put a column in place of the basis column ``out``; ``change`` is the inverse times that column."""
    row = inverse[out] / change[out]
    rows, columns = np.flatnonzero(change), np.flatnonzero(row)
    inverse[np.ix_(rows, columns)] -= np.outer(change[rows], row[columns])
    inverse[out] = row


def combined(inverse: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The inverse times a column with few entries."""
    held = np.flatnonzero(column)
    return (inverse[:, held] * column[held]).sum(axis=1)


def inverted(basis: np.ndarray) -> np.ndarray:
    """The inverse, column by column: most entries are 0, and numpy's own can hang in a process that runs a Spark session."""
    inverse, place = np.eye(len(basis)), np.full(len(basis), -1)
    for number, column in enumerate(basis.T):
        change = combined(inverse, column)
        out = int(np.where(place < 0, np.abs(change), -1).argmax())
        place[out] = number
        enter(inverse, change, out)
    return inverse[np.argsort(place)]


def fractional_cover(counts: dict[int, int], capacity: int, gap: float) -> dict[tuple[int, ...], float]:
    """Configurations and how often to use each to cover the counts, at most one sequence or the share ``gap`` above the fewest.

    Where the bound stays too low to show that, the search ends when twenty rounds save less than that.
    """
    lengths = np.array(sorted(counts))
    need = np.array([counts[x] for x in lengths], float)
    basis = np.array([np.bincount(f, minlength=capacity + 1)[lengths] for f in full_fillings(counts, capacity)], float).T
    bound, before = lengths @ need / capacity, np.inf
    for number in count():
        if number % 20 == 0:  # afresh, before rounding errors add up
            inverse = inverted(basis)
            amounts, prices = np.maximum(combined(inverse, need), 0), inverse.sum(axis=0)
            if before - amounts.sum() <= max(1, gap * bound):
                break
            before = amounts.sum()
        value, chosen = best_values(lengths, prices, capacity)
        bound = max(bound, prices @ need / value[capacity])
        if amounts.sum() - bound <= max(1, gap * bound) or value[capacity] <= 1 + 1e-9:
            break
        worth = prices + value[capacity - lengths]  # of the best configuration that holds a length
        for first in np.argsort(-worth)[: np.count_nonzero(worth > 1 + 1e-9)]:
            column, room = np.zeros(len(lengths)), capacity - int(lengths[first])
            column[first] = 1
            while chosen[room] >= 0:
                column[chosen[room]] += 1
                room -= int(lengths[chosen[room]])
            gain = prices @ column - 1
            if gain <= 0.2 * (value[capacity] - 1):  # worth little since the prices changed
                continue
            change = combined(inverse, column)
            falling = np.flatnonzero(change > 1e-7)
            steps = amounts[falling] / change[falling]
            ties = falling[steps <= steps.min() * (1 + 1e-9) + 1e-9]
            out = ties[change[ties].argmax()]
            step = amounts[out] / change[out]
            enter(inverse, change, out)
            basis[:, out] = column
            amounts = np.maximum(amounts - step * change, 0)
            amounts[out] = step
            prices = prices - gain * inverse[out]
    fillings = (tuple(np.repeat(lengths, column.astype(int))[::-1].tolist()) for column in basis.T)
    return dict(zip(fillings, amounts.tolist()))


def best_fit(counts: dict[int, int], capacity: int) -> Fillings:
    """Place what the counts hold, longest first, into the fullest sequence with room."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    is_open = np.zeros(capacity + 1, bool)

    def put(filling: tuple[int, ...], room: int, times: int) -> None:
        groups[room].append((filling, times))
        is_open[room] = True

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            rooms = np.flatnonzero(is_open[length:])
            if len(rooms):
                room = length + int(rooms[0])
                filling, times = groups[room].pop()
                is_open[room] = bool(groups[room])
                if times > left:
                    put(filling, room, times - left)
                    times = left
                put((*filling, length), room - length, times)
                left -= times
            else:
                each = min(capacity // length, left)
                put((length,) * each, capacity - each * length, left // each)
                left -= left // each * each
    return [x for found in groups.values() for x in found]


def plan_sequences(counts: dict[int, int], capacity: int, gap: float = 0.0005) -> Fillings:
    """Fillings that hold exactly the counted pieces."""
    left = {length: n for length, n in counts.items() if n}
    plain = best_fit(left, capacity)
    fillings: Fillings = []
    if left.get(capacity):
        fillings.append(((capacity,), left.pop(capacity)))
    if left:
        cover = fractional_cover(left, capacity, gap)
        for filling, amount in sorted(cover.items(), key=lambda x: (-x[1], x[0])):
            each = {length: filling.count(length) for length in set(filling)}
            times = min(int(amount + 1e-6), *(left[length] // n for length, n in each.items()))
            if times:
                fillings.append((filling, times))
                for length, n in each.items():
                    left[length] -= n * times
    fillings += best_fit({length: n for length, n in left.items() if n}, capacity)
    return min(fillings, plain, key=lambda plan: sum(times for _, times in plan))  # rounding can cost a small corpus a sequence


def place_table(fillings: Fillings) -> dict[str, np.ndarray]:
    """For runs of ranks of one length: first key, first sequence, pieces a sequence and offset of the first."""
    rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for filling, times in fillings:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            each = filling.count(length)
            rows.append(((length << 44) + rank[length], sequence, each, offset))
            rank[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {name: table[:, i] for i, name in enumerate(("key", "sequence", "each", "offset"))}


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts and cut those over the capacity; the first piece of a cut document is the shorter one.

    ``place`` numbers a task's pieces of equal length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, end, part = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, owner = [], []
            for at, ids in enumerate(code.encode_all(batch.column(1).to_pylist())):
                ids += end
                size, start, piece = len(ids) // 4, 0, 0
                while start < size:
                    length = (size - start - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), seen[length]))
                    owner.append(at)
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            if not rows:
                continue
            columns = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(columns[0].astype(np.int32))]
                + [pa.array(x) for x in columns[1:]]
                + [pa.array(np.full(len(rows), part, np.int64))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "place", "part"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, place long, part long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(
    spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, gap: float = 0.0005
) -> DataFrame:
    """A row per piece: doc_id, piece, start, length, ids_crc32, and its sequence_id and offset there."""
    pieces = stored(spark, token_pieces(documents, tokenizer, end_id, capacity), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = place_table(plan_sequences(histogram, capacity, gap))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = (frame["length"].to_numpy() << 44) + frame.pop("rank").to_numpy()
            at = np.searchsorted(plan["key"], key, side="right") - 1
            rank, each = key - plan["key"][at], plan["each"][at]
            frame["sequence_id"] = plan["sequence"][at] + rank // each
            frame["offset"] = plan["offset"][at] + rank % each * frame["length"]
            yield frame

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(spark, documents, tokenizer_file("byte_bpe_50k.json"))
