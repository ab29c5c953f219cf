"""Web archives (WARC): write pages, and find and read records in parallel.

Writing: of pages with equal payloads of some size, the one with the largest
id is stored as a ``response``; the others become ``revisit`` records that
point to it and keep only their HTTP header.

Reading splits every file into ranges. A task searches its range for what looks
like the start of a record and sends on the candidate's offset together with
the offset of the record that would follow it. A payload may hold the same magic
bytes, so only the chain counts: pointer jumping from the file's start (each
step doubles the distance) marks the candidates that can be reached; the
others lie inside payloads. A file's offsets are 16 bytes a record, and files
are closed at ``FILE_BYTES``, which bounds the group that one task holds.

Defined results: null html is an empty payload; a null page_id or url is
written and read back as null. Null ids are never referred to. Rows that repeat
the id of the stored page are stored too. Reading a damaged file ends at the
last record that the chain reaches. An empty table gives an archive without files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.files import open_store, stored, write_once
from fieldbook.session import work_folder

FILE_BYTES = 128 << 20
RANGE_BYTES = 16 << 20
READ_BYTES = 4 << 20
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
FIELD = re.compile(rb"(?m)^([\w-]+): *(.*?)\r$")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the page's HTTP response, or its header alone for a revisit."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        payload = b""
    fields.append(f"Content-Length: {len(http) + len(payload)}")
    return b"".join([*(f"{x}\r\n".encode() for x in fields), b"\r\n", http, payload, b"\r\n\r\n"])


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the payloads, which are most of what has to meet the digests; adds their sizes."""
    for batch in batches:
        payloads = batch.column(2).to_pylist()
        small = pa.array([pa.compress(x, "zstd", asbytes=True) for x in payloads], pa.binary())
        columns = [*batch.columns[:2], small, batch.column(3), pa.array([len(x) for x in payloads], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "payload", "digest", "size"])


def write_pages(
    spark: SparkSession, pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write page_id, url and html as archives; returns a table of the files and their sizes."""
    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= least
    kept = pages.where(large).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    kept = kept.where("n > 1 and kept is not null").select("digest", "kept")
    packed = pages.mapInArrow(pack, "page_id long, url string, payload binary, digest binary, size long")
    large = F.col("size") >= least
    other = F.when(large & ~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    linked = packed.join(kept, "digest", "left").select("page_id", "url", "payload", "size", other.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record(page_id, url, pa.decompress(payload, size, "zstd", asbytes=True) if size else b"", refers_to, date)
            for batch in batches
            for page_id, url, payload, size, refers_to in zip(*(x.to_pylist() for x in batch.columns), strict=True)
        )
        for first in records:

            def fill(out: pa.NativeFile, first: bytes = first) -> None:
                for one in chain([first], records):
                    out.write(one)
                    if out.tell() >= FILE_BYTES:
                        break
                sizes.append(out.tell())

            sizes: list[int] = []
            name = write_once(folder, ".warc", fill)
            yield pa.RecordBatch.from_pydict({"file": [name], "size": sizes})

    files = linked.mapInArrow(write, "file string, size long")
    return stored(spark, files, "warc-files")


def candidates(data: bytes, start: int, end: int) -> Iterator[tuple[int, int]]:
    """(offset, successor) of all that looks like a record and begins in the first ``end - start`` bytes."""
    for found in MAGIC.finditer(data, 0, end - start + 9):
        head = data.find(b"\r\n\r\n", found.start())
        length = LENGTH.search(data, found.start(), head) if head >= 0 else None
        if length and found.start() < end - start:
            yield start + found.start(), start + head + 4 + int(length[1]) + 4


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted offsets a chain from offset 0 meets, by pointer jumping."""
    n = len(offsets)
    jump = np.searchsorted(offsets, successors)
    jump[(jump < n) & (offsets[np.minimum(jump, n - 1)] != successors)] = n
    jump = np.append(jump, n)
    met = np.zeros(n + 1, bool)
    met[0] = offsets[0] == 0
    while True:
        before = met.sum()
        met[jump[met]] = True
        if met.sum() == before and (jump == n).all():
            return met[:n]
        jump = jump[jump]


def find_records(files: DataFrame, folder: str) -> DataFrame:
    """Offsets of all records: file, start, end; in order within a file, each file within one partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for row in (x for batch in batches for x in batch.to_pylist()):
            with store.open_input_file(f"{path}/{row['file']}") as source:
                end, more = min(row["at"] + RANGE_BYTES, row["size"]), 1 << 16
                while True:  # a header may reach far into the next range
                    data = source.read_at(end - row["at"] + more, row["at"])
                    last = max((x.start() for x in MAGIC.finditer(data, 0, end - row["at"] + 9)), default=0)
                    if row["at"] + len(data) >= row["size"] or data.find(b"\r\n\r\n", last) >= 0:
                        break
                    more *= 8
            found = list(candidates(data, row["at"], end))
            yield pa.RecordBatch.from_pydict(
                {"file": [row["file"]] * len(found), "start": [a for a, _ in found], "end": [b for _, b in found]},
                schema=pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64())]),
            )

    def follow(table: pa.Table) -> pa.Table:
        table = table.sort_by("start")
        return table.filter(pa.array(reachable(table.column("start").to_numpy(), table.column("end").to_numpy())))

    ranges = files.select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(RANGE_BYTES))).alias("at"))
    found = ranges.repartition("file", "at").mapInArrow(search, "file string, start long, end long")
    return found.groupBy("file").applyInArrow(follow, "file string, start long, end long")


def parse(data: bytes) -> tuple:
    """(page_id, url, record type, payload or None, payload bytes, hex SHA-1, refers_to) of one record."""
    head = data.index(b"\r\n\r\n")
    fields = {k.lower(): v.decode() for k, v in FIELD.findall(data[: head + 2])}
    block = data[head + 4 : head + 4 + int(fields[b"content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = re.search(r"page:(\d*|-\d+)>", fields[b"warc-record-id"])[1]
    url = fields.get(b"warc-target-uri")
    if fields[b"warc-type"] == "revisit":
        size, to = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields[b"warc-refers-to"]
        digest = base64.b32decode(fields[b"warc-payload-digest"].removeprefix("sha1:")).hex()
        payload, refers_to = None, int(re.search(r"page:(-?\d+)>", to)[1])
    else:
        size, digest, refers_to = len(payload), hashlib.sha1(payload).hexdigest(), None
    return int(page) if page else None, url and unquote(url), fields[b"warc-type"], payload, size, digest, refers_to


def read_pages(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives; ``html`` is null for revisits, and left out without ``payloads``."""
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("html", pa.binary())]
    kinds += [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema([x for x in kinds if payloads or x[0] != "html"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                upto = at + 1
                while upto < len(rows) and rows[upto]["file"] == rows[at]["file"] and rows[upto]["end"] <= rows[at]["start"] + READ_BYTES:
                    upto += 1
                first = rows[at]["start"]
                with store.open_input_file(f"{path}/{rows[at]['file']}") as source:
                    data = source.read_at(rows[upto - 1]["end"] - first, first)
                found = zip(*(parse(data[x["start"] - first : x["end"] - first]) for x in rows[at:upto]))
                columns = dict(zip((name for name, _ in kinds), found))
                yield pa.RecordBatch.from_pydict({x: columns[x] for x in schema.names}, schema=schema)
                at = upto

    text = "page_id long, url string, record_type string, html binary, payload_bytes long, payload_digest string, refers_to long"
    found = find_records(files, folder).mapInArrow(read, text if payloads else text.replace("html binary, ", ""))
    return found.withColumn("html", F.col("html").cast("string")) if payloads else found


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records that reading them back finds."""
    folder = work_folder(spark, "web-archive")
    files = write_pages(spark, spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    found = read_pages(files, folder, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
