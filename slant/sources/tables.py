"""Reading the article tables from a data folder.

A data folder holds one Parquet table per name, ``<data_dir>/<name>.parquet``
(a single file or a folder of part files).  Tables with a declared schema
are read with it after a look at the stored columns: one that is gone or has
another type fails the job, and further ones are left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slant.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stamp(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Size, number of files and time of change of a table; none if it is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    held = fs.getContentSummary(path)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(path).getModificationTime()


def input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """The state of the tables that models are trained on; it changes when rows
    are added or replaced."""
    return sum((table_stamp(spark, data_dir, name) for name in ("news_articles", "stop_terms")), ())


_STORED: dict[tuple, T.StructType] = {}


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """The columns in a table's files, looked up once for each state of it."""
    key = (spark.sparkContext.applicationId, data_dir, name, table_stamp(spark, data_dir, name))
    if key not in _STORED:
        _STORED[key] = spark.read.parquet(table_path(data_dir, name)).schema
    return _STORED[key]


def _check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    kinds = {f.name: f.dataType.simpleString() for f in stored.fields}
    wrong = [
        f"{f.name} {f.dataType.simpleString()} ({kinds.get(f.name, 'missing')})"
        for f in declared.fields
        if kinds.get(f.name) != f.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"table {name} has other columns than declared: {', '.join(wrong)}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Batch-read table ``name``; checks and uses the declared schema when one exists."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        _check_schema(stored_schema(spark, data_dir, name), schema, name)
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _stream_glob(path: str) -> str:
    """File stream sources watch a folder or a glob, not a single file.

    A table stored as one file is turned into a glob that matches exactly
    that file; a folder is watched as it is, so new part files dropped into
    it are picked up as they arrive.
    """
    if os.path.isdir(path) or "://" in path or not path or path[-1] in "]*?":
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream (Parquet) with its declared schema."""
    schema = schema or SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(table_path(data_dir, name)))
