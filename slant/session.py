"""Workspace folders for tables, models and streaming checkpoints.

Jobs that must leave durable output (prepared tables, saved models,
quarantine tables, stream checkpoints) write under one workspace folder
that every executor can reach.  The workspace lives inside the folder the
cluster names in ``spark.checkpoint.dir``; it is never a machine-local
temporary folder.  Where that setting is absent, as on a laptop, the session's
warehouse folder takes its place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORKSPACE_NAME = "slant"
#: Raised when what jobs write changes, so that older outputs aren't found again.
LAYOUT = 1


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, else its warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder under which slant jobs write their tables."""
    return f"{checkpoint_root(spark)}/{WORKSPACE_NAME}"


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder path for one output of one run."""
    return f"{workspace(spark)}/{kind}/{uuid.uuid4().hex}"


def _keyed_folder(spark: SparkSession, kind: str, key: tuple) -> str:
    digest = hashlib.sha256(repr((LAYOUT, *key)).encode()).hexdigest()
    return f"{workspace(spark)}/{kind}/{digest[:32]}"


def keyed_path(spark: SparkSession, kind: str, key: tuple) -> str:
    """A fresh path for an output that later sessions find by its ``key``."""
    return f"{_keyed_folder(spark, kind, key)}/{uuid.uuid4().hex}"


def latest_path(spark: SparkSession, kind: str, key: tuple, last: str = "") -> str | None:
    """The newest complete output under ``key``, from any session.

    ``last`` names the table within the output that is written last.
    """
    jvm = spark.sparkContext._jvm
    done = f"/{last}/_SUCCESS".replace("//", "/")
    pattern = jvm.org.apache.hadoop.fs.Path(f"{_keyed_folder(spark, kind, key)}/*{done}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    newest = max(found or [], key=lambda status: status.getModificationTime(), default=None)
    if newest is None:
        return None
    output = newest.getPath().toString().removesuffix(done)
    return f"{_keyed_folder(spark, kind, key)}/{output.rsplit('/', 1)[1]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and read it back.

    Reading the written table back cuts the lineage: later stages start
    from durable files instead of recomputing (and re-reading) the inputs,
    so a lost executor costs at most a re-read of these files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by:
        return df.sparkSession.read.parquet(path)
    # The schema is known, so reading back needs no pass over file footers.
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Whether Spark removes the shuffle files of a query as soon as it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables between the steps of one job, each dropped when no step needs it.

    Only folders that the same object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, kind: str):
        self._spark, self._kind = spark, kind
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a folder of its own and read it back.

        ``df`` runs this once only, so its shuffle files go at once; else they
        would stay until the driver happens to collect its garbage.
        """
        conf, path = self._spark.conf, new_path(self._spark, self._kind)
        before = conf.get(_SHUFFLE_CLEANUP, None)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            table = write_table(df, path)
        finally:
            if before is None:
                conf.unset(_SHUFFLE_CLEANUP)
            else:
                conf.set(_SHUFFLE_CLEANUP, before)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove ``tables``; nothing that is still to run may read them."""
        self._keep([(t, path) for t, path in self._written if all(t is not x for x in tables)])

    def drop_others(self, *tables: DataFrame) -> None:
        """Remove all that was written but ``tables``."""
        self._keep([(t, path) for t, path in self._written if any(t is x for x in tables)])

    def _keep(self, kept: list[tuple[DataFrame, str]]) -> None:
        context = self._spark.sparkContext
        for path in {path for _, path in self._written} - {path for _, path in kept}:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._written = kept


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of driver-known values (a schema report, a class
    dictionary), built from literals inside the JVM rather than by shipping
    Python rows.  Meant for a handful of metadata rows, never for data.
    """
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    values = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*values))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
    )
