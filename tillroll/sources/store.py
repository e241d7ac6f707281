"""Loading the store tables with their declared schemas."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import unquote

import pandas as pd
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types of its declared schema."""


class Store:
    """The store tables and the lists beside them as lazy DataFrames, by name: ``store.invoice``.

    A table may be given as a function that opens it; that runs when the table is first used.
    """

    genre: DataFrame
    artist: DataFrame
    album: DataFrame
    track: DataFrame
    employee: DataFrame
    campaign: DataFrame
    patron: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    activity: DataFrame
    media_type: DataFrame
    playlist: DataFrame
    playlist_track: DataFrame

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        found = self._tables[name]
        if not isinstance(found, DataFrame):
            found = self._tables[name] = found()
        return found

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> Store:
        """This store with some tables read from elsewhere."""
        return Store(**self._tables | tables)


_shared: ContextVar[tuple[str, Store] | None] = ContextVar("shared store", default=None)


@contextmanager
def sharing(data_dir: str, store: Store) -> Iterator[None]:
    """Inside, and in this thread, ``load_store`` answers with ``store`` for ``data_dir``."""
    token = _shared.set((data_dir, store))
    try:
        yield
    finally:
        _shared.reset(token)


def declared(schema: T.StructType, name: str) -> list[str]:
    """The declared columns of table ``name``; raises ``SchemaMismatch`` if ``schema`` lacks one or its type."""
    fields = SCHEMAS[name].fields
    actual = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return [field.name for field in fields]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and project it.

    Every declared column must exist with exactly the declared type; extra
    columns are dropped.  Raises ``SchemaMismatch`` otherwise.
    """
    return df.select(*declared(df.schema, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one store table (Parquet) and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def load_store(spark: SparkSession, data_dir: str) -> Store:
    """All tables under ``data_dir`` (``<name>.parquet`` each), opened on first use."""
    shared = _shared.get()
    if shared and shared[0] == data_dir:
        return shared[1]
    return Store(**{name: partial(read_table, spark, data_dir, name) for name in SCHEMAS})


def _footers(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The Spark schema of each Parquet file as JSON, from its footer alone."""
    for frame in files:
        schemas = []
        for path in frame.path:
            store, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            schema = parquet.read_schema(inner, filesystem=store).remove_metadata()
            schemas.append(from_arrow_schema(schema, prefer_timestamp_ntz=True).json())
        yield pd.DataFrame({"path": frame.path, "schema": schemas})


def check_parts(df: DataFrame, name: str) -> DataFrame:
    """``df``, if every file it reads carries the columns and types of table ``name``.

    Spark takes the schema from one file and reads NULLs where another lacks a column.  Here the executors
    read the footers of all files; different schemas, few as they are, come back.  Raises ``SchemaMismatch``.
    """
    spark = df.sparkSession
    files = spark.createDataFrame([(unquote(f),) for f in df.inputFiles()], "path string")
    found = files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_footers, "path string, schema string")
    for row in found.groupBy("schema").agg(F.min("path").alias("path")).collect():
        try:
            declared(T.StructType.fromJson(json.loads(row.schema)), name)
        except SchemaMismatch as problem:
            raise SchemaMismatch(f"{problem} in {row.path}") from None
    return df


def table_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows and columns of one store table; a file that lacks a column is an error."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown store table {name}")
    return check_parts(read_table(spark, data_dir, name), name)
