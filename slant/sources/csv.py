"""Headed CSV exports whose quoted fields hold newlines, commas and quotes.

Writing quotes any field holding the delimiter, a quote, CR or LF, doubles
embedded quotes, and keeps leading and trailing spaces (Spark's writer
trims them unless told not to).  Timestamps are written as ISO 8601 with
microseconds and an offset, so the instant survives.  Reading uses
``multiLine``: a quoted field may span lines.  A multiline CSV file cannot
be split: one task reads all of it.  Exports are therefore cut into files of
``ROWS_PER_FILE`` rows, so that a larger table gives more files, not longer ones.

The format cannot tell an empty string from a missing value: both come
back as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Some 10 to 40 MB of articles.
ROWS_PER_FILE = 2000

_COMMON = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed, quoted CSV folder of files of at most ``ROWS_PER_FILE`` rows."""
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, needed: Sequence[str] = ()
) -> DataFrame:
    """Read a headed multiline CSV file or folder.

    With a ``schema``, its columns are found by their names in the header, in
    any order; other columns are left out.  A column that the header lacks is
    NULL throughout, or fails the job if it is ``needed``.  No record is
    dropped: fields that a short one lacks are NULL, as is a value that its
    column's type doesn't allow, and further fields of a long one are ignored.
    All files of a folder must have the same header; another one fails the job.

    Without a schema, types are inferred, which reads every value once more.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", "true")
    if schema is None:
        return reader.option("mode", "FAILFAST").option("inferSchema", "true").option("samplingRatio", "1.0").csv(path)
    header = reader.csv(path).columns
    missing = [name for name in needed if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in schema.fields}
    stored = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in header])
    rows = reader.schema(stored).option("enforceSchema", "false").option("mode", "PERMISSIVE").csv(path)
    return rows.select(
        *(F.col(name) if name in header else F.lit(None).cast(kind).alias(name) for name, kind in kinds.items())
    )
