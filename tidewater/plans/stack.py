"""The jobs together: all of them on one stream of messages, and the archive made readable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.silver import permit_routes, publish_silver_topics
from tidewater.session import new_run_dir
from tidewater.sinks.tables import COMMIT_COLUMN, Lakehouse
from tidewater.sources.tables import (CHANGE_SCHEMAS, DOCUMENT_FRAMES, DOCUMENT_TOPIC, TOPIC_FRAMES, load_registry, read_frames,
                                      table_path)
from tidewater.streaming.jobs import (ARCHIVE_NAMESPACE, COUNTS_TABLE, CURATED_MESSAGES, OUTCOMES, archive_rows,
                                      curate_batch_handler, ensure_archive_tables, start_archive_job,
                                      start_framed_silver_job, start_unify_job)
from tidewater.streaming.runtime import drain, file_stream, run_batches


def published_frames(spark: SparkSession, topics_root: str) -> DataFrame:
    """Messages of a topic folder as a stream of frames; a folder has no partitions or offsets, so these are null."""
    return file_stream(spark, topics_root).select(
        "key", "value", "topic", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"))


# ---------------------------------------------------------------- ingest_all_topics

def ingest_all_topics(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Run the silver, unifier and archive jobs on one stream of broker messages and report each job's counts.

    Every job has its own checkpoint, so each goes on where it stopped when it
    is started again in the same ``run_dir``. What the silver job publishes
    comes back to the archive. ``operations.job_counts`` has the counts of
    every batch.
    """
    run_dir = run_dir or new_run_dir(spark, "all-topics")
    lake, topics = Lakehouse(spark, f"{run_dir}/lakehouse"), f"{run_dir}/topics"

    def messages() -> DataFrame:
        return reduce(DataFrame.unionByName, [
            file_stream(spark, table_path(data_dir, t), max_files).select("key", "value", "topic", "partition", "offset", "timestamp")
            for t in (TOPIC_FRAMES, DOCUMENT_FRAMES)])

    route = permit_routes((DOCUMENT_TOPIC,))[0]
    silver = start_framed_silver_job(messages(), route, lake, topics, f"{run_dir}/silver-checkpoint",
                                     lambda: load_registry(spark, data_dir, CHANGE_SCHEMAS), counted_as="silver")
    drain(silver)
    drain(start_unify_job(messages(), load_registry(spark, data_dir), lake, f"{run_dir}/unified", f"{run_dir}/unify-checkpoint",
                          counted_as="unify"))
    ensure_archive_tables(lake, archive_rows(read_frames(spark, data_dir)))
    drain(start_archive_job(messages().unionByName(published_frames(spark, topics)), lake, f"{run_dir}/archive-checkpoint"))
    return lake.read(COUNTS_TABLE).groupBy("job", "topic").agg(*[F.sum(c).alias(c) for c in ("messages", *OUTCOMES)])


# ---------------------------------------------------------------- curate_silver_archive

def curate_archive(spark: SparkSession, data_dir: str, lake: Lakehouse, checkpoint: str) -> DataFrame:
    """Decode what the archive has gained since the last run with this ``checkpoint``; returns all decoded messages."""
    tables = [f"{ARCHIVE_NAMESPACE}.{t}" for t in sorted(lake.tables(ARCHIVE_NAMESPACE))]
    archived = reduce(DataFrame.unionByName, [
        file_stream(spark, lake.table_location(t), schema=spark.table(t).schema).drop(COMMIT_COLUMN) for t in tables])
    drain(run_batches(archived, curate_batch_handler(
        lake, lambda: load_registry(spark, data_dir) + load_registry(spark, data_dir, CHANGE_SCHEMAS)), checkpoint))
    return lake.read(CURATED_MESSAGES)


def curate_silver_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the silver topics, then decode the archive's raw payloads into typed tables."""
    run_dir = new_run_dir(spark, "curated")
    lake = Lakehouse(spark, f"{run_dir}/lakehouse")
    ensure_archive_tables(lake, archive_rows(read_frames(spark, data_dir)))
    for name, frames in (("topics", file_stream(spark, table_path(data_dir, TOPIC_FRAMES))),
                         ("published", published_frames(spark, publish_silver_topics(spark, data_dir)))):
        drain(start_archive_job(frames, lake, f"{run_dir}/{name}-checkpoint"))
    return curate_archive(spark, data_dir, lake, f"{run_dir}/curate-checkpoint")
