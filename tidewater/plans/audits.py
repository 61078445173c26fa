"""Audits of the change log: lost changes, changed fields, and the delay until changes reach silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.conversions import micros_to_timestamp
from tidewater.functions.decimals import normalized_number, vsd_text
from tidewater.operators.changes import dedupe_messages
from tidewater.operators.ranges import exact_quantile, least_covering
from tidewater.operators.scans import blocked_scan
from tidewater.sources.tables import (ACCOUNT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES, PERMIT_CHANGES, SILVER_COMMITS,
                                      TXN_CHANGES, read_table)

OFFSET_BUCKET = 1 << 16

# The fields of each change table's row key.
ROW_KEYS = {PERMIT_CHANGES: ("LPCO_NO", "LPCO_SN"), COMMODITY_CHANGES: ("LPCO_CMDT_SN",), MAPPING_CHANGES: ("LPCO_MPNG_ID",),
            ACCOUNT_CHANGES: ("account_id",), TXN_CHANGES: ("txn_id",)}


# ---------------------------------------------------------------- change_chain_audit

def _digest(image: str) -> Column:
    """256 bits that differ for images that differ in any field; null for no image."""
    text = F.to_json(F.col(image), {"ignoreNullFields": "false"})
    return F.when(F.col(image).isNotNull(), F.unhex(F.sha2(text, 256)))


def _key_part(name: str, dtype: str) -> Column:
    value = F.when(F.col("after").isNotNull(), F.col("after")[name]).otherwise(F.col("before")[name])
    return normalized_number(vsd_text(value)) if dtype.startswith("struct") else value.cast("string")


def broken_chains(changes: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Changes whose ``before`` image is not what the previous change of the same row left behind.

    A row's changes are compared along the offsets of their partition, by
    digests of whole images. Snapshot reads (``r``) and first changes break
    nothing; changes whose ``key`` has a null part are skipped, and repeated
    deliveries count once. A variable-scale key is compared by its value. The
    scan cuts the log into ranges of offsets, so a row with many changes is
    read by many tasks.
    """
    types = {f.name: f.dataType.simpleString() for f in changes.schema["after"].dataType.fields}
    parts = [_key_part(k, types[k]) for k in key]
    rows = dedupe_messages(changes.select(
        "topic", "kafka_partition", "kafka_offset", "op", "msg_key", F.array(*parts).alias("row_key"),
        _digest("before").alias("before"), _digest("after").alias("after")))
    rows = rows.where(~F.exists("row_key", lambda part: part.isNull()))
    scanned = blocked_scan(rows, ["topic", "kafka_partition", "row_key"], ["kafka_offset"],
                           F.floor(F.col("kafka_offset") / OFFSET_BUCKET), F.struct("kafka_offset", "op", "after"), "max",
                           "previous")
    broken = F.col("previous").isNotNull() & ~F.col("op").eqNullSafe("r") & ~F.col("before").eqNullSafe(F.col("previous.after"))
    return scanned.where(broken).select(
        "topic", "kafka_partition", "kafka_offset", F.col("previous.kafka_offset").alias("previous_offset"), "op",
        F.col("previous.op").alias("previous_op"), "msg_key")


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost changes of all five change tables: each row is a change that does not follow from the one before it."""
    return reduce(DataFrame.unionByName, [broken_chains(read_table(spark, data_dir, t), k) for t, k in ROW_KEYS.items()])


# ---------------------------------------------------------------- permit_field_audit

def changed_fields(changes: DataFrame) -> DataFrame:
    """One row per message and field that differs between its ``before`` and ``after`` images.

    ``field`` has the source's name, ``old_value`` and ``new_value`` the values
    as text. Text is compared exactly. Repeated deliveries count once.
    """
    updates = changes.where(F.col("before").isNotNull() & F.col("after").isNotNull())
    found = F.array_compact(F.array(*[
        F.when(~F.col("before")[f.name].eqNullSafe(F.col("after")[f.name]), F.struct(
            F.lit(f.name).alias("field"), F.col("before")[f.name].cast("string").alias("old_value"),
            F.col("after")[f.name].cast("string").alias("new_value")))
        for f in changes.schema["after"].dataType.fields]))
    audited = updates.select("kafka_partition", "kafka_offset", "after.LPCO_NO", "after.LPCO_SN", found.alias("found"),
                             F.col("after.LAST_MODFR_ID").alias("changed_by"),
                             micros_to_timestamp("after.LAST_MOD_DTTM").alias("changed_at")).where(F.size("found") > 0)
    return dedupe_messages(audited, ("kafka_partition", "kafka_offset")).select(
        "kafka_partition", "kafka_offset", F.col("LPCO_NO").alias("lpco_no"), F.col("LPCO_SN").alias("lpco_sn"),
        F.inline("found"), "changed_by", "changed_at")


def permit_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of permits: what each update changed, from what to what, by whom and when."""
    return changed_fields(read_table(spark, data_dir, PERMIT_CHANGES))


# ---------------------------------------------------------------- permit_route_latency

# The silver table that each permit change table feeds.
ROUTE_TABLES = {PERMIT_CHANGES: "silver.tb_cb_lpco", COMMODITY_CHANGES: "silver.tb_cb_lpco_cmdt",
                MAPPING_CHANGES: "silver.tb_cb_lpco_mpng"}

PERMIT_ROUTE_LATENCY_SQL = f"""
WITH m AS ({" UNION ALL ".join(f'''
           SELECT DISTINCT '{silver}' AS table_name, kafka_partition, kafka_offset, kafka_timestamp
           FROM {table} WHERE after IS NOT NULL''' for table, silver in ROUTE_TABLES.items())}),
     c AS (SELECT m.table_name, kafka_offset, floor((epoch_us(min(committed_at)) - epoch_us(m.kafka_timestamp)) / 1000) AS ms
           FROM m LEFT JOIN {SILVER_COMMITS} s ON s.table_name = m.table_name AND s.kafka_partition = m.kafka_partition
                AND m.kafka_offset BETWEEN first_offset AND last_offset
           GROUP BY m.table_name, m.kafka_partition, kafka_offset, m.kafka_timestamp)
SELECT t.table_name, count(c.table_name) AS messages, count(*) FILTER (WHERE c.table_name IS NOT NULL AND ms IS NULL) AS pending,
       CAST(min(ms) AS BIGINT) AS min_ms, avg(ms) AS mean_ms, CAST(quantile_disc(ms, 0.95) AS BIGINT) AS p95_ms,
       CAST(max(ms) AS BIGINT) AS max_ms
FROM (VALUES {", ".join(f"('{t}')" for t in ROUTE_TABLES.values())}) t(table_name) LEFT JOIN c ON c.table_name = t.table_name
GROUP BY t.table_name
"""


def route_latencies(messages: DataFrame, commits: DataFrame, tables: list[str]) -> DataFrame:
    """Per silver table its messages, those still pending, and the delay of the others in whole milliseconds.

    A message is committed by the earliest commit that covers its offset; later
    ones are retries. ``messages`` are distinct rows of (table_name,
    kafka_partition, kafka_offset, kafka_timestamp). Every one of ``tables`` has a
    row, also without messages.
    """
    committed = least_covering(messages, commits, ["table_name", "kafka_partition"], "kafka_offset", "first_offset",
                               "last_offset", "committed_at")
    delay = F.floor((F.unix_micros("committed_at") - F.unix_micros("kafka_timestamp")) / 1000)
    delays = committed.select("table_name", delay.alias("ms"))
    totals = delays.groupBy("table_name").agg(
        F.count("*").alias("messages"), F.count_if(F.col("ms").isNull()).alias("pending"), F.min("ms").alias("min_ms"),
        F.avg("ms").alias("mean_ms"), F.max("ms").alias("max_ms"))
    quantile = exact_quantile(delays.where("ms is not null"), ["table_name"], "ms", 95, "p95_ms")
    routes = messages.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
    return routes.join(totals, "table_name", "left").join(quantile, "table_name", "left").select(
        "table_name", F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("pending", F.lit(0)).alias("pending"),
        "min_ms", "mean_ms", "p95_ms", "max_ms")


def permit_route_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long permit changes take from the broker to the commit that puts them into silver, per route."""
    messages = [read_table(spark, data_dir, t).where(F.col("after").isNotNull()).select(
        F.lit(silver).alias("table_name"), "kafka_partition", "kafka_offset", "kafka_timestamp").distinct()
        for t, silver in ROUTE_TABLES.items()]
    return route_latencies(reduce(DataFrame.unionByName, messages), read_table(spark, data_dir, SILVER_COMMITS),
                           list(ROUTE_TABLES.values()))
