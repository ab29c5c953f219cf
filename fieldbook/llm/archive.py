"""Token archive: a corpus as equal-length sequences in Arrow stream files.

Every file is an Arrow IPC stream whose batches hold ``ids`` and ``mask`` as
fixed-size lists, so a reader maps the file into memory and gets any sequence
or mask by its number without copying or decoding. Ids take two bytes where the
tokenizer's vocabulary allows it, else four. The documents follow each other
without gaps; only a file's last sequence is padded, where the mask is false.
An index table (Parquet) beside the files says where each document starts.

Files hold consecutive ranges of doc_id: one range partition becomes one file,
so tasks write side by side and the order over all files is ascending.

Defined results: a null or empty text is a document of the end id alone. Null
doc_ids come first; rows that repeat a doc_id follow each other, each with its
own tokens. An empty table gives an archive without files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.files import open_store, write_once
from fieldbook.llm.tokens import encoder, tokenizer_file
from fieldbook.session import work_folder

#: Sequences in a batch of a file.
BATCH_ROWS = 512


def sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """A batch of whole sequences; what lacks at the end is padded with 0 and masked."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = pa.array(np.arange(rows * length) < len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), length), pa.FixedSizeListArray.from_arrays(mask, length)],
        ["ids", "mask"],
    )


def write_archive(
    spark: SparkSession, documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Write doc_id and text of all documents as an archive; returns its index.

    The index has a row per document: doc_id, part (number of the file in
    order), file, position (of its first id in the file) and n_tokens.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        kind = np.dtype("<u2" if code.size <= 1 << 16 else "<u4")
        end, full = np.array([end_id], "<u4").tobytes(), BATCH_ROWS * length
        doc_ids: list[pa.Array] = []
        lengths: list[int] = []

        def stream(out: pa.NativeFile) -> None:
            waiting: list[np.ndarray] = []
            n_waiting = 0
            with pa.ipc.new_stream(out, sequence_batch(np.zeros(0, kind), length).schema) as file:
                for batch in batches:
                    doc_ids.append(batch.column(0))
                    for ids in code.encode_all(batch.column(1).to_pylist()):
                        waiting.append(np.frombuffer(ids + end, "<u4").astype(kind))
                        lengths.append(len(waiting[-1]))
                        n_waiting += lengths[-1]
                        if n_waiting >= full:
                            flat = np.concatenate(waiting)
                            whole = len(flat) // full * full
                            for at in range(0, whole, full):
                                file.write_batch(sequence_batch(flat[at : at + full], length))
                            waiting, n_waiting = [flat[whole:]], len(flat) - whole
                if waiting:
                    file.write_batch(sequence_batch(np.concatenate(waiting), length))

        name = write_once(f"{folder}/files", ".arrow", stream)
        sizes = np.array(lengths, np.int64)
        if len(sizes):
            part, rows = TaskContext.get().partitionId(), len(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(doc_ids),
                    pa.array(np.full(rows, part, np.int64)),
                    pa.array([name] * rows),
                    pa.array(np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                ],
                ["doc_id", "part", "file", "position", "n_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    index = ordered.mapInArrow(write, "doc_id long, part long, file string, position long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def open_sequences(folder: str, file: str) -> tuple[list[np.ndarray], pa.ChunkedArray]:
    """(ids, masks) of one file, batch by batch; the ids are 2-D arrays that share the file's memory."""
    store, path = open_store(f"{folder}/files/{file}")
    local = store.type_name == "local"
    table = pa.ipc.open_stream(pa.memory_map(path) if local else store.open_input_file(path)).read_all()
    width = table.schema.field("ids").type.list_size
    return [x.flatten().to_numpy().reshape(-1, width) for x in table.column("ids").chunks], table.column("mask")


def read_documents(index: DataFrame, folder: str) -> DataFrame:
    """Read every document back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def read(table: pa.Table) -> pa.Table:
        chunks, _ = open_sequences(folder, table.column("file")[0].as_py())
        ids = np.concatenate([x.reshape(-1) for x in chunks])
        starts, sizes = table.column("position").to_numpy(), table.column("n_tokens").to_numpy()
        sums = [zlib.crc32(ids[a : a + n].astype("<u4")) for a, n in zip(starts, sizes)]
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "start": pa.array(table.column("first").to_numpy() + starts),
                "n_tokens": table.column("n_tokens"),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
        )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return index.join(files, "part").groupBy("part").applyInArrow(read, schema)


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as a token archive and read place, length and checksum of each one back."""
    folder = work_folder(spark, "token-archive")
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    index = write_archive(spark, documents, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_documents(index, folder)
