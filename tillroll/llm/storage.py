"""Where jobs keep intermediate tables and binary files: the folder that all executors share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir


#: Folders of this run, and those of tables that ``materialize`` wrote.
_named: set[str] = set()
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own below the shared checkpoint folder; nothing is written there yet."""
    folder = f"{checkpoint_dir(spark)}/tillroll-{name}-{uuid.uuid4().hex}"
    _named.add(folder)
    return folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the work before this point.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _written[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` wrote in this run, once nothing lazy reads them any more."""
    for table in tables:
        delete_folder(table.sparkSession, _written.pop(table))


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``new_folder`` named in this run; any other is an error."""
    _named.remove(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_file(path: str, *parts: bytes) -> None:
    """Write one binary file from a task; ``path`` may be any address that pyarrow's file systems know.

    Callers pick a name that no other task attempt uses and list it in their output rows, so a file
    of a failed attempt is never read.
    """
    store, inner = fs.FileSystem.from_uri(_address(path))
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner) as out:
        for part in parts:
            out.write(part)


def open_file(path: str):
    """Open a binary file for reading at any position."""
    store, inner = fs.FileSystem.from_uri(_address(path))
    return store.open_input_file(inner)


def _address(path: str) -> str:
    """``file:/x`` as Hadoop prints it, in the form ``file:///x``."""
    return f"file://{path[5:]}" if path.startswith("file:/") and not path.startswith("file://") else path
