"""Stream sources and micro-batch plumbing shared by the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


# A first run takes its backlog in batches of this size, since jobs cache the batch that they write to several tables.
BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: StructType | None = None) -> DataFrame:
    """A Parquet folder, or a single ``*.parquet`` file, read as a stream from its earliest file.

    A folder that may still be empty needs a ``schema``. A batch takes up to
    ``max_files_per_trigger`` files, or BATCH_BYTES of them if that is not given.

    The file source watches folders; a single file is addressed as a glob
    that matches exactly that name.
    """
    from tidewater.session import prepare

    prepare(spark)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    source = path.rstrip("/")
    if source.endswith(".parquet"):
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def replay_as_files(df: DataFrame, path: str, files: int, order_cols: list[str] | None = None) -> str:
    """Write a table as up to ``files`` Parquet slices, so a stream takes it in several batches.

    With ``order_cols`` the slices follow the first column's order (bounds
    from ``approxQuantile``), written one after another: the file source
    reads files by modification time, so later slices must also be written
    later, as a log is replayed in broker order.
    """
    if not order_cols:
        df.repartition(files).write.mode("errorifexists").parquet(path)
        return path
    from pyspark.sql import functions as F

    first = order_cols[0]
    key = F.col(first).cast("long") if dict(df.dtypes)[first].startswith("timestamp") else F.col(first)
    keyed = df.withColumn("_replay_key", key)
    bounds = sorted(set(keyed.approxQuantile("_replay_key", [i / files for i in range(1, files)], 0.001)))
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_replay_key") >= lo)
        if hi is not None:
            cond = cond & (F.col("_replay_key") < hi)
        part = keyed.where(cond) if lo is not None else keyed.where(cond | F.col("_replay_key").isNull())
        part.drop("_replay_key").sortWithinPartitions(*order_cols).write.mode("append").parquet(path)
    return path


def commit_id(checkpoint: str, batch_id: int) -> str:
    """Identity of one micro-batch: stable across restarts from the same checkpoint.

    A new checkpoint location starts a new sequence of ids, so a backfill
    from the earliest offset writes new commits instead of replacing old ones.
    """
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}-{batch_id:08d}"


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, str], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None,
                output_mode: str = "append") -> StreamingQuery:
    """Run ``handle(batch, commit_id)`` for every non-empty micro-batch; returns the started query.

    An empty batch (such as the one that only advances a watermark) writes
    nothing.

    ``available_now`` drains what is available and stops (backfills, tests);
    otherwise the query runs on a ``processing_time`` trigger.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        handle(batch, commit_id(checkpoint, batch_id))

    writer = (stream.writeStream.foreachBatch(each).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
