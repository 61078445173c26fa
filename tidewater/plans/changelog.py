"""Reports over the bronze change log: delivery health, capture lag, volume, hot keys.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results for DuckDB over the same Parquet tables
(registered as views under their table names); the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.routing import route_regex
from tidewater.operators.changes import captured
from tidewater.operators.scans import blocked_scan, top_k
from tidewater.sources.tables import CHANGE_TABLES, read_change_log, read_frames, read_table

# Offsets per bucket in blocked scans along a partition's log.
OFFSET_BUCKET = 1 << 16


def _log_sql(cols: str) -> str:
    return " UNION ALL ".join(f"SELECT {cols} FROM {t}" for t in CHANGE_TABLES)


CHANGE_LOG_COLUMNS = ("topic, kafka_partition, kafka_offset, kafka_timestamp, msg_key, op, "
                      "struct_extract(source, 'ts_ms') AS source_ts_ms, "
                      "struct_extract(source, 'connector') AS source_connector, "
                      "struct_extract(source, 'name') AS source_name, "
                      "struct_extract(source, 'schema') AS source_schema, "
                      "struct_extract(source, 'table') AS source_table, "
                      "struct_extract(source, 'snapshot') AS source_snapshot, "
                      "after IS NOT NULL AS has_after, ts_ms")
CHANGE_LOG_SQL = _log_sql(CHANGE_LOG_COLUMNS)
DISTINCT_LOG_SQL = (f"SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * "
                    f"FROM ({CHANGE_LOG_SQL})")


def distinct_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log headers, one row per broker message."""
    return read_change_log(spark, data_dir).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


# ---------------------------------------------------------------- capture_filter

CAPTURE_FILTER_SQL = f"""
SELECT topic,
       count(*) FILTER (WHERE kept) AS rows_kept,
       count(*) FILTER (WHERE NOT kept) AS rows_dropped
FROM (
  SELECT topic, coalesce(
    (source_connector = 'oracle' AND (
        regexp_full_match(source_schema || '.' || source_table, '(ESWTEST\\.)?ESW\\.TB_CB_LPCO')
        OR (regexp_full_match(source_schema || '.' || source_table, '(ESWTEST\\.)?ESW\\.TB_CB_LPCO_.*')
            AND NOT regexp_full_match(source_schema || '.' || source_table,
                                      '(ESWTEST\\.)?ESW\\.TB_CB_LPCO_CMDT'))))
    OR (source_connector = 'postgresql' AND source_schema = 'nbe_mock'
        AND source_schema || '.' || source_table IN ('nbe_mock.accounts', 'nbe_mock.transactions',
            'nbe_mock.customers', 'nbe_mock.branches', 'nbe_mock.banks')),
    false) AS kept
  FROM ({CHANGE_LOG_SQL})
) GROUP BY topic
"""


def capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each topic keeps and drops under the capture include lists."""
    log = read_change_log(spark, data_dir).withColumn("kept", captured())
    return log.groupBy("topic").agg(
        F.count_if(F.col("kept")).alias("rows_kept"),
        F.count_if(~F.col("kept")).alias("rows_dropped"))


# ---------------------------------------------------------------- route_regex

ROUTE_REGEX_SQL = f"""
SELECT capture_topic,
       CASE WHEN regexp_full_match(capture_topic, 'oracle_esw\\.ESW\\..*')
            THEN 'raw-' || substr(capture_topic, 16) ELSE capture_topic END AS routed_topic,
       count(*) AS rows
FROM (SELECT source_name || '.' || source_schema || '.' || source_table AS capture_topic
      FROM ({CHANGE_LOG_SQL}))
GROUP BY capture_topic
"""


def route_regex_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture topic of each change, the topic the connector renames it to, and row counts."""
    log = read_change_log(spark, data_dir)
    capture = F.concat(F.col("source_name"), F.lit("."), F.col("source_schema"), F.lit("."), F.col("source_table"))
    counts = log.groupBy(capture.alias("capture_topic")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("capture_topic", route_regex("capture_topic").alias("routed_topic"), "rows")


# ---------------------------------------------------------------- dedupe_deliveries

DEDUPE_DELIVERIES_SQL = f"""
SELECT DISTINCT topic, kafka_partition, kafka_offset, op, ts_ms FROM ({CHANGE_LOG_SQL})
"""


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broker message of the change tables."""
    return distinct_log(spark, data_dir).select("topic", "kafka_partition", "kafka_offset", "op", "ts_ms")


# ---------------------------------------------------------------- delivery and offset reports

def _offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, partition, offset) of every delivery, change tables and raw frames."""
    parts = [read_table(spark, data_dir, t).select(
        "topic", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
        for t in CHANGE_TABLES]
    parts.append(read_frames(spark, data_dir).select("topic", "partition", "offset"))
    return reduce(DataFrame.unionByName, parts)


OFFSETS_SQL = " UNION ALL ".join(
    [f"SELECT topic, kafka_partition AS partition, kafka_offset AS \"offset\" FROM {t}" for t in CHANGE_TABLES]
    + ["SELECT topic, partition, \"offset\" FROM topic_frames"])

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT topic, partition, sum(n) AS deliveries, count(*) AS messages,
       sum(n) - count(*) AS repeated, max(n) AS max_copies
FROM (SELECT topic, partition, "offset", count(*) AS n FROM ({OFFSETS_SQL}) GROUP BY ALL)
GROUP BY topic, partition
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct messages and repeats per topic partition."""
    per_msg = _offsets(spark, data_dir).groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_msg.groupBy("topic", "partition").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("messages"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"), F.max("n").alias("max_copies"))


OFFSET_GAP_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM ({OFFSETS_SQL})),
     s AS (SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
                  count(*) AS distinct_offsets FROM d GROUP BY ALL),
     g AS (SELECT d.topic, d.partition, count(*) AS gaps FROM d
           JOIN s USING (topic, partition)
           WHERE d."offset" < s.max_offset AND NOT EXISTS (
             SELECT 1 FROM d d2 WHERE d2.topic = d.topic AND d2.partition = d.partition
               AND d2."offset" = d."offset" + 1)
           GROUP BY ALL)
SELECT s.topic, s.partition, min_offset, max_offset, distinct_offsets,
       max_offset - min_offset + 1 - distinct_offsets AS missing, coalesce(gaps, 0) AS gaps
FROM s LEFT JOIN g USING (topic, partition)
"""


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing inside each topic partition's offset range, and how many runs they form.

    A run of missing offsets ends at each present offset whose predecessor
    among the present offsets is more than one below it. The predecessor is
    the running maximum of earlier offsets, taken with a blocked scan over
    offset ranges, so a partition's log of any length is spread over many
    tasks; one aggregate then gives the range, the count and the runs.
    """
    d = _offsets(spark, data_dir).distinct()
    prev = blocked_scan(d, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / OFFSET_BUCKET),
                        "offset", "max", "prev")
    stats = prev.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.count_if(F.col("offset") - F.col("prev") > 1).alias("gaps"))
    return stats.select("topic", "partition", "min_offset", "max_offset", "distinct_offsets",
                        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
                        "gaps")


# ---------------------------------------------------------------- volume and lag

CHANGE_VOLUME_HOURLY_SQL = f"""
SELECT source_table, date_trunc('hour', make_timestamp(source_ts_ms * 1000)) AS hour, op,
       count(*) AS changes,
       count(*) FILTER (WHERE source_snapshot IN ('true', 'last')) AS snapshot_reads
FROM ({DISTINCT_LOG_SQL}) GROUP BY ALL
"""


def change_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes per source table, UTC hour of the source commit and operation."""
    log = distinct_log(spark, data_dir)
    hour = F.date_trunc("hour", F.timestamp_millis("source_ts_ms"))
    return log.groupBy("source_table", hour.alias("hour"), "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("source_snapshot").isin("true", "last")).alias("snapshot_reads"))


CAPTURE_LAG_STATS_SQL = f"""
SELECT source_table, count(*) AS changes, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       avg(lag_ms) AS mean_lag_ms, count(*) FILTER (WHERE lag_ms > 60000) AS over_minute
FROM (SELECT source_table, epoch_us(kafka_timestamp) // 1000 - source_ts_ms AS lag_ms FROM ({DISTINCT_LOG_SQL}))
GROUP BY source_table
"""


def _lag(log: DataFrame) -> DataFrame:
    return log.withColumn("lag_ms", F.unix_millis("kafka_timestamp") - F.col("source_ts_ms"))


def capture_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from source commit to broker append, per source table."""
    lag = _lag(distinct_log(spark, data_dir))
    return lag.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("changes"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("mean_lag_ms"),
        F.count_if(F.col("lag_ms") > 60000).alias("over_minute"))


def approx_capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail capture lag per source table, from a mergeable quantile sketch.

    ``percentile_approx`` returns values that occur, with rank error at most
    ``1/accuracy`` of n, well inside a 1% bound.
    """
    lag = _lag(distinct_log(spark, data_dir))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], 10000)
    return lag.groupBy("source_table").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "source_table", "n", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"))


LATE_CHANGE_REPORT_SQL = f"""
WITH l AS (
  SELECT topic, coalesce(max(source_ts_ms) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - source_ts_ms, 0) AS lateness
  FROM ({DISTINCT_LOG_SQL}))
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE lateness > 3600000) AS late,
       coalesce(max(lateness), 0) AS max_lateness_ms
FROM l GROUP BY topic
"""


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose source commit is over an hour older than a commit logged before them.

    The running maximum of commit times along each partition's offsets is a
    blocked scan, so a partition of any length never lands in a single task.
    """
    log = distinct_log(spark, data_dir).select("topic", "kafka_partition", "kafka_offset", "source_ts_ms")
    scanned = blocked_scan(log, ["topic", "kafka_partition"], ["kafka_offset"],
                           F.floor(F.col("kafka_offset") / OFFSET_BUCKET), "source_ts_ms", "max", "prev_max")
    late = scanned.withColumn("lateness", F.coalesce(F.col("prev_max") - F.col("source_ts_ms"), F.lit(0)))
    return late.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness") > 3600000).alias("late"),
        F.coalesce(F.max("lateness"), F.lit(0)).cast("bigint").alias("max_lateness_ms"))


# ---------------------------------------------------------------- keys

HEAVY_HITTER_KEYS_SQL = f"""
WITH c AS (SELECT topic, msg_key, count(*) AS changes FROM ({DISTINCT_LOG_SQL}) GROUP BY ALL),
     t AS (SELECT topic, sum(changes) AS total FROM c GROUP BY topic),
     r AS (SELECT c.*, row_number() OVER (PARTITION BY topic ORDER BY changes DESC, msg_key ASC) AS rank
           FROM c)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, msg_key, changes, changes / total AS share
FROM r JOIN t USING (topic) WHERE rank <= 5
"""


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most changed row keys per topic and their share of the topic's messages."""
    log = distinct_log(spark, data_dir).select("topic", "msg_key")
    counts = log.groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("changes"))
    totals = counts.groupBy("topic").agg(F.sum("changes").alias("_total"))
    top = top_k(counts, ["topic"], [F.col("changes").desc(), F.col("msg_key").asc()], 5,
                salt_cols=["msg_key"])
    return top.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "msg_key", "changes",
        (F.col("changes") / F.col("_total")).alias("share"))


def approx_distinct_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct row keys per topic and UTC day of the source commit (HyperLogLog++)."""
    log = distinct_log(spark, data_dir)
    day = F.to_date(F.timestamp_millis("source_ts_ms"))
    return log.groupBy("topic", day.alias("day")).agg(
        F.approx_count_distinct("msg_key", 0.01).cast("double").alias("keys_est"),
        F.count(F.lit(1)).alias("changes"))


# ---------------------------------------------------------------- reconcile

RECONCILE_BRONZE_SILVER_SQL = f"""
SELECT topic, count(*) AS messages,
       count(DISTINCT (kafka_partition, kafka_offset)) AS distinct_messages,
       count(*) FILTER (WHERE op = 'd') AS deletes,
       count(*) FILTER (WHERE NOT has_after) AS no_image,
       count(*) FILTER (WHERE has_after) AS silver_rows,
       count(*) FILTER (WHERE has_after) + count(*) FILTER (WHERE NOT has_after) = count(*) AS balanced
FROM ({CHANGE_LOG_SQL}) GROUP BY topic
"""


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row conservation from bronze to silver per topic."""
    log = read_change_log(spark, data_dir)
    per = log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("distinct_messages"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.count_if(~F.col("has_after")).alias("no_image"),
        F.count_if(F.col("has_after")).alias("silver_rows"))
    return per.withColumn("balanced", (F.col("silver_rows") + F.col("no_image")) == F.col("messages"))
