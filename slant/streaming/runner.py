"""Starting, draining and reading back streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slant.session import path_exists


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Run ``writer`` over everything available now, then stop.

    With ``availableNow`` the source's rate limits still apply, so a large
    backlog is processed in several checkpointed micro-batches.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def to_files(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append to a Parquet folder; the sink's commit log makes it exactly-once."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )


def ledger_writer(path: str):
    """``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A replayed batch overwrites its own folder, so replays are harmless.
    Used for update-mode aggregates: every batch holds the new values of the
    groups it changed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def to_ledger(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Write an update-mode aggregate into a per-batch ledger (see :func:`ledger_writer`)."""
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(ledger_writer(path))
        .option("checkpointLocation", checkpoint)
    )


def ledger_latest(spark: SparkSession, path: str, keys: list[str], empty: DataFrame) -> DataFrame:
    """Latest value of every group in a ledger (the value from its last batch).

    ``empty`` gives the result when the stream produced no batch at all.
    """
    if not path_exists(spark, path):
        return empty
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")
