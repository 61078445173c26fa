"""Upkeep of the silver lakehouse: missing rows after an outage, and small files."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import to_silver
from tidewater.operators.ranges import least_covering
from tidewater.plans.audits import ROUTE_TABLES
from tidewater.plans.silver import banking_routes, permit_routes, run_bronze_to_silver
from tidewater.plans.streams import run_archive
from tidewater.session import cut_lineage, new_run_dir
from tidewater.sinks.tables import Lakehouse
from tidewater.sources.tables import (ACCOUNT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES, PERMIT_CHANGES, SILVER_COMMITS,
                                      TOPIC_FRAMES, TXN_CHANGES, read_frames, read_table, table_path)
from tidewater.streaming.jobs import ARCHIVE_NAMESPACE, archive_rows, ensure_archive_tables
from tidewater.streaming.runtime import file_stream, replay_as_files

# ---------------------------------------------------------------- silver_backfill

# Commits that a backfill adds are logged here, in the form of the jobs' own commit log.
BACKFILL_LOG = "operations.silver_commits"
OFFSETS_PER_COMMIT = 1 << 16
MESSAGE = ["table_name", "kafka_partition", "kafka_offset"]

SILVER_BACKFILL_SQL = f"""
WITH m AS ({" UNION ALL ".join(f'''
           SELECT DISTINCT '{silver}' AS table_name, kafka_partition, kafka_offset, msg_key
           FROM {table} WHERE after IS NOT NULL''' for table, silver in ROUTE_TABLES.items())})
SELECT *, EXISTS (SELECT 1 FROM {SILVER_COMMITS} s WHERE s.table_name = m.table_name
                  AND s.kafka_partition = m.kafka_partition AND last_offset > kafka_offset) AS skipped
FROM m WHERE NOT EXISTS (SELECT 1 FROM {SILVER_COMMITS} s WHERE s.table_name = m.table_name
                         AND s.kafka_partition = m.kafka_partition AND kafka_offset BETWEEN first_offset AND last_offset)
"""


def missing_messages(changes: dict[str, DataFrame], commits: DataFrame) -> DataFrame:
    """Messages with a new image that no commit put into silver, by the silver table that ``changes`` feed.

    ``skipped`` tells whether the job had already gone past the message.
    """
    messages = reduce(DataFrame.unionByName, [
        df.where(F.col("after").isNotNull()).select(F.lit(table).alias("table_name"), "kafka_partition", "kafka_offset",
                                                    "msg_key").distinct() for table, df in changes.items()])
    part = MESSAGE[:2]
    missing = least_covering(messages, commits, part, "kafka_offset", "first_offset", "last_offset", "commit_id").where(
        "commit_id is null").drop("commit_id")
    reached = commits.groupBy(*part).agg(F.max("last_offset").alias("reached"))
    return missing.join(reached, part, "left").select(
        *MESSAGE, "msg_key", F.coalesce(F.col("reached") > F.col("kafka_offset"), F.lit(False)).alias("skipped"))


def backfill(changes: dict[str, DataFrame], commits: DataFrame, lake: Lakehouse) -> DataFrame:
    """Append the silver rows of all missing messages to their tables and log the commits; returns the messages.

    Commits of earlier backfills count, so a second run appends nothing. The
    commit id follows from the messages, so a run that failed between writing
    and logging replaces its own rows when it is repeated.
    """
    if lake.exists(BACKFILL_LOG):
        commits = commits.select("commit_id", *MESSAGE[:2], "first_offset", "last_offset").unionByName(
            lake.read(BACKFILL_LOG).withColumn("commit_id", F.lit(0).cast("long")).drop("committed_at"))
    missing = cut_lineage(lake.spark, missing_messages(changes, commits))
    counts = missing.groupBy("table_name").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*MESSAGE[1:]).cast("decimal(38,0)")).alias("sum")).collect()
    for r in counts:
        commit_id = "backfill-" + hashlib.sha1(f"{r['n']} {r['sum']}".encode()).hexdigest()
        mine = missing.where(F.col("table_name") == r["table_name"])
        rows = changes[r["table_name"]].join(mine.select(*MESSAGE[1:]), MESSAGE[1:], "left_semi").dropDuplicates(MESSAGE[1:])
        lake.commit(to_silver(rows, r["table_name"]), r["table_name"], commit_id, evolve=True)
        # All offsets between two appended ones are in silver, so a range may span them.
        spans = mine.groupBy(*MESSAGE[:2], F.floor(F.col("kafka_offset") / OFFSETS_PER_COMMIT)).agg(
            F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
        lake.commit(spans.select(*MESSAGE[:2], "first_offset", "last_offset", F.current_timestamp().alias("committed_at")),
                    BACKFILL_LOG, f"{r['table_name']}.{commit_id}")
    return missing


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every permit change that no commit put into silver, append its row, and report it."""
    changes = {silver: read_table(spark, data_dir, t) for t, silver in ROUTE_TABLES.items()}
    return backfill(changes, read_table(spark, data_dir, SILVER_COMMITS), Lakehouse(spark, new_run_dir(spark, "backfill") + "/lakehouse"))


# ---------------------------------------------------------------- compact_silver_tables

BATCHES = 4
# Bytes of a table that one task replays.
REPLAY_BYTES = 16 << 20


def replay_in_batches(spark: SparkSession, data_dir: str, tables: tuple[str, ...], target: str) -> int:
    """Write the tables as files for BATCHES batches; returns how many files of each table a batch takes."""
    sizes = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, t))
             .agg(F.sum("length")).first()[0] or 0 for t in tables]
    files = max(1, -(-max(sizes) // (BATCHES * REPLAY_BYTES)))
    for table in tables:
        replay_as_files(read_table(spark, data_dir, table), table_path(target, table), BATCHES * files)
    return files


def compact_tables(lake: Lakehouse, tables: dict[str, str]) -> DataFrame:
    """Compact every table of ``tables`` (catalog id: reported name) that holds rows, and count its files."""
    found = []
    for table_id, name in tables.items():
        rows = lake.read(table_id).count()
        if rows:
            found.append((name, rows, *lake.compact(table_id)))
    return lake.spark.createDataFrame(found, "table_name string, rows long, files_before long, files_after long")


def compact_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let the silver and archive jobs write their tables in several batches, then merge the small files."""
    run_dir = new_run_dir(spark, "compaction")
    reports = []
    for name, tables, routes in (("permits", (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES), permit_routes()),
                                 ("banking", (TXN_CHANGES, ACCOUNT_CHANGES), banking_routes())):
        files = replay_in_batches(spark, data_dir, tables, f"{run_dir}/{name}-input")
        lake = run_bronze_to_silver(spark, f"{run_dir}/{name}-input", tables, routes, f"{run_dir}/{name}", files)
        reports.append(compact_tables(lake, {r.table_id: r.table_id for r in routes if lake.exists(r.table_id)}))
    lake = Lakehouse(spark, f"{run_dir}/archive/lakehouse")
    files = replay_in_batches(spark, data_dir, (TOPIC_FRAMES,), f"{run_dir}/archive-input")
    stream = file_stream(spark, table_path(f"{run_dir}/archive-input", TOPIC_FRAMES), files)
    ensure_archive_tables(lake, archive_rows(read_frames(spark, data_dir)))
    run_archive(spark, stream, lake, f"{run_dir}/archive/checkpoint")
    reports.append(compact_tables(lake, {f"{ARCHIVE_NAMESPACE}.{t}": t for t in sorted(lake.tables(ARCHIVE_NAMESPACE))}))
    return reduce(DataFrame.unionByName, reports)
