"""Quality rules and an n-gram likelihood ratio that decides on every document.

Base statistics come from the words and lines of the whole text. The verdict on
what passes the base rules is a log-likelihood ratio: word sequences are hashed
into buckets, and each bucket's count in trusted documents is compared with what
the whole corpus lets expect. A bucket with few occurrences says little, so its
ratio is drawn towards zero by its own count; a clean document with many rare
words keeps a score near zero. A document's score is the mean log ratio of its
own sequences. Documents with a score of at least ``LEAST_SCORE`` stay; there is
no drawing of lots, so equal texts get equal verdicts.

Everything is built-in DataFrame functions. Counting combines within tasks of a
few gigabytes, so a bucket costs one row per task, however frequent its words.
The buckets grow with the cube root of the corpus: their ratios, 4 bytes each,
go to every task as one packed table (a quarter of a gigabyte for 100 TB of
text), where a document's sequences are looked up by position. So documents are
scored where they are read, and no text or sequence is shuffled for it.

Defined results: a null text has no words, symbols or lines, and fails the base
rules like any text under 20 words. Repeated rows are judged alike. Without
trusted documents the ratio is zero for all sequences and everything that
passes the base rules stays. An empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.files import stored

WINDOW = 8
LEAST_SCORE = -0.2

#: Buckets of the smallest corpus, and buckets for each cube root of a byte of text.
LEAST_BUCKETS = 1 << 16
BUCKETS_PER_ROOT = 850

#: Buckets whose ratios one task packs together, as a power of two.
ROW_BITS = 12

#: Text whose sequences one task counts, at most about, where the cluster has enough tasks.
TASK_BYTES = 4 << 30

#: Occurrences in trusted documents that every bucket is given beside the counted and the expected ones.
PRIOR = 2.0

#: Trusted ids up to this number are sent to every task; for more, Spark chooses the join.
MOST_SENT = 1 << 23


def with_codes(documents: DataFrame) -> DataFrame:
    """Add ``words`` (runs of characters other than ASCII white space), and hashes of each word and each pair."""
    text = F.coalesce("text", F.lit(""))
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    documents = documents.withColumn("words", F.array_remove(F.split(text, " "), ""))
    documents = documents.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
    return documents.withColumn("pairs", joined("codes", 1))


def joined(codes: str, distance: int) -> Column:
    """Hash of every code with the one ``distance`` further on, where there is one."""
    each = F.transform(codes, lambda code, i: F.xxhash64(code, F.get(F.col(codes), i + distance)))
    return F.slice(each, 1, F.greatest(F.size(codes) - distance, F.lit(0)))


def with_repeated_words(documents: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of 8 words that occur more than once in the text.

    Only texts with a repeated window go on: their windows are sorted by hash,
    those equal to a neighbour are kept, and the distances between their
    positions add up to the words that they cover.
    """
    windows, ranked, starts = (F.col(x) for x in ("_windows", "_ranked", "_starts"))
    documents = documents.withColumn("_fours", joined("pairs", 2)).withColumn("_windows", joined("_fours", 4))
    documents = documents.withColumn(
        "_ranked",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.array_sort(F.transform(windows, lambda code, i: F.struct(code.alias("code"), i.alias("at")))),
        ),
    )
    twins = F.transform(
        ranked,
        lambda x, k: F.when(
            (x["code"] == F.get(ranked, k - 1)["code"]) | (x["code"] == F.get(ranked, k + 1)["code"]), x["at"]
        ),
    )
    documents = documents.withColumn("_starts", F.array_sort(F.array_compact(twins)))
    steps = F.transform(starts, lambda at, k: F.least(F.coalesce(at - F.get(starts, k - 1), F.lit(WINDOW)), F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return documents.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_fours", "_windows", "_ranked", "_starts"
    )


def with_base_statistics(documents: DataFrame) -> DataFrame:
    """Add the counts that the base rules need; takes what ``with_codes`` returns."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    documents = documents.withColumn("_lines", lines).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    return with_repeated_words(documents.drop("_lines"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """doc_ids of all documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(size: int) -> int:
    """A power of two that grows with the cube root of the bytes of text."""
    return max(LEAST_BUCKETS, 1 << math.ceil(math.log2(BUCKETS_PER_ROOT * size ** (1 / 3) + 1)))


def sequence_counts(documents: DataFrame, trusted: DataFrame, buckets: int, tasks: int) -> DataFrame:
    """Occurrences n, and n_good in trusted documents, for every bucket. All documents count."""
    trusted = trusted.withColumn("good", F.lit(1))
    trusted = F.broadcast(trusted) if trusted.count() <= MOST_SENT else trusted
    marked = documents.select("doc_id", "text").join(trusted, "doc_id", "left").coalesce(tasks)
    codes = with_codes(marked).select("good", F.explode(F.concat("codes", "pairs")).alias("code"))
    found = codes.select(F.col("code").bitwiseAND(buckets - 1).alias("bucket"), F.lit(1).alias("n"), F.coalesce("good", F.lit(0)).alias("n_good"))
    every = documents.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("n"), F.lit(0).alias("n_good"))
    return found.union(every).groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_good").alias("n_good"))


def packed_ratios(counts: DataFrame) -> DataFrame:
    """One row and column: the log ratio of the counted to the expected trusted occurrences, by bucket."""
    n, n_good = counts.agg(F.sum("n"), F.sum("n_good")).first()
    expected = F.col("n") * ((n_good or 0) / (n or 1))
    ratio = F.log((F.col("n_good") + PRIOR) / (expected + PRIOR)).cast("float").alias("ratio")

    def in_order(at: str, value: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(at, value)))[value].alias("ratio")

    rows = counts.select("bucket", ratio).groupBy(F.shiftright("bucket", ROW_BITS).alias("row")).agg(in_order("bucket", "ratio"))
    return rows.agg(F.flatten(in_order("row", "ratio")).alias("ratio"))


def judge(documents: DataFrame, trusted: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """doc_id, base statistics, base_failed, score and kept of every row."""
    spark, size = documents.sparkSession, text_bytes(documents)
    buckets, tasks = bucket_count(size), max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    ratios = packed_ratios(stored(spark, sequence_counts(documents, trusted, buckets, tasks), "sequence-counts"))

    def add(total: Column, code: Column) -> Column:
        return total + F.get("_ratios", code.bitwiseAND(buckets - 1).cast("int"))

    # The table stands in one expression only, behind a filter that Spark cannot move below the row numbers. So it is
    # read in place; next to the columns made before, every row would carry a copy of it.
    rows = with_base_statistics(with_codes(documents.select("doc_id", "text"))).withColumn("_row", F.monotonically_increasing_id())
    rows = rows.where("_row >= 0").withColumn("_ratios", ratios.scalar())
    total = F.aggregate(F.concat("codes", "pairs"), F.lit(0.0), add)
    score = total / F.greatest(F.size("codes") + F.size("pairs"), F.lit(1))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = rows.select("doc_id", *counts, failed.alias("base_failed"), score.alias("score"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base statistics and verdict of every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    trusted = trusted_ids(spark.read.parquet(f"{base_dir}/labels.parquet"))
    return judge(documents, trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
