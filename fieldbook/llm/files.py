"""Files in the shared work folder that tasks read and write themselves.

Spark writes tables; the formats here (token archives, web archives, query
vectors) are written by the tasks, under the folder that ``spark.checkpoint.dir``
names. A task writes to a name of its own and then renames it, and only names
that come back through Spark's results are read, so a task that is repeated
after a lost executor leaves nothing half-written behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fieldbook.session import work_folder


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI; a path without a scheme is a local one."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_once(folder: str, suffix: str, write: Callable[[pa.NativeFile], None]) -> str:
    """Write one new file under the folder and return its name once it is complete."""
    store, path = open_store(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/.{name}.part") as out:
        write(out)
    store.move(f"{path}/.{name}.part", f"{path}/{name}")
    return name


def read_tables(folder: str, columns: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of a Parquet table that Spark wrote, one file after the other, in order of name."""
    store, path = open_store(folder)
    files = [f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
    for name in sorted(files):
        with store.open_input_file(name) as source:
            yield from pq.ParquetFile(source).iter_batches(batch_size=rows, columns=columns)


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """The table, written to a new shared folder and read back: computed once, and safe against lost executors."""
    path = f"{work_folder(spark, name)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def free_name(table: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column is called so in any case."""
    taken = {x.lower() for x in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
