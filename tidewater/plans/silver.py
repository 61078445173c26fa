"""Bronze-to-silver jobs and the silver catalog.

Silver tables are an append-only history of row images: snapshot reads,
inserts and updates all append a row; deletes vanish. The jobs read change
tables as streams from the earliest offset, write typed silver tables and
silver topics through idempotent commits, and checkpoint their progress.
Each run below works in a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.routing import route_by_field, route_silver_topic, route_source_table, route_table_id
from tidewater.operators.changes import SILVER_TABLE_COLUMN, to_silver
from tidewater.session import new_run_dir
from tidewater.sinks.tables import Lakehouse
from tidewater.sinks.topics import read_topic
from tidewater.sources.tables import (ACCOUNT_CHANGES, CHANGE_SCHEMAS, COMMODITY_CHANGES, DOCUMENT_FRAMES,
                                      DOCUMENT_TOPIC, MAPPING_CHANGES, PERMIT_CHANGES, TXN_CHANGES, load_registry,
                                      read_change_log, read_table, table_path)
from tidewater.streaming.jobs import Route, route_for, start_framed_silver_job, start_silver_job
from tidewater.streaming.runtime import drain, file_stream, run_batches

PERMIT_PREFIX = "silver.oracle_esw."
PERMIT_STRIP = "raw-"
# The eight permit-system topics the bronze-to-silver job is configured for.
PERMIT_ROUTE_TOPICS = ("raw-TB_CB_LPCO", "raw-TB_CB_LPCO_AMDT_ATTCH_DOC", "raw-TB_CB_LPCO_ATTCH_DOC",
                       "raw-TB_CB_LPCO_CMDT", "raw-TB_CB_LPCO_CMNT", "raw-TB_CB_LPCO_CNCL_ATTCH_DOC",
                       "raw-TB_CB_LPCO_CSTMS", "raw-TB_CB_LPCO_MPNG")
# Bronze topic carried by each change table.
TABLE_TOPICS = {PERMIT_CHANGES: "raw-TB_CB_LPCO", COMMODITY_CHANGES: "raw-TB_CB_LPCO_CMDT",
                MAPPING_CHANGES: "raw-TB_CB_LPCO_MPNG", ACCOUNT_CHANGES: "pg1.nbe_mock.accounts",
                TXN_CHANGES: "pg1.nbe_mock.transactions"}


def permit_routes(topics=PERMIT_ROUTE_TOPICS) -> list[Route]:
    return [route_for(t, PERMIT_PREFIX, PERMIT_STRIP, "full") for t in topics]


def banking_routes() -> list[Route]:
    return [route_for(TABLE_TOPICS[t], "silver.", None, "last-segment") for t in (TXN_CHANGES, ACCOUNT_CHANGES)]


def run_bronze_to_silver(spark: SparkSession, data_dir: str, tables: tuple[str, ...], routes: list[Route],
                         run_dir: str | None = None, max_files_per_trigger: int | None = None,
                         registry: list[dict] = ()) -> Lakehouse:
    """Stream the change tables through the routes until drained; return the lakehouse written.

    ``max_files_per_trigger`` bounds each micro-batch when a backlog is large.
    """
    run_dir = run_dir or new_run_dir(spark, "bronze-to-silver")
    lake = Lakehouse(spark, f"{run_dir}/lakehouse")
    streams = {TABLE_TOPICS[t]: file_stream(spark, table_path(data_dir, t), max_files_per_trigger)
               for t in tables}
    drain(start_silver_job(streams, routes, lake, f"{run_dir}/topics", f"{run_dir}/checkpoint", registry=registry))
    return lake


BRONZE_TO_SILVER_PERMITS_SQL = f"""
SELECT 'silver.tb_cb_lpco' AS __iceberg_table, unnest(after) FROM {PERMIT_CHANGES} WHERE after IS NOT NULL
"""


def bronze_to_silver_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permit-header changes to the append-only silver table ``silver.tb_cb_lpco``."""
    lake = run_bronze_to_silver(spark, data_dir, (PERMIT_CHANGES,), permit_routes(("raw-TB_CB_LPCO",)))
    return lake.read("silver.tb_cb_lpco")


def bronze_to_silver_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All configured permit routes in one streaming job; rows and columns written per route."""
    routes = permit_routes()
    lake = run_bronze_to_silver(spark, data_dir, (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES), routes)
    present = {TABLE_TOPICS[t] for t in (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES)}
    rows = []
    for r in routes:
        if r.input_topic not in present or not lake.exists(r.table_id):
            continue
        table = lake.read(r.table_id)
        rows.append((r.input_topic, r.silver_topic, r.table_id, table.count(), len(table.columns)))
    schema = "source_topic string, silver_topic string, table_id string, rows_written bigint, column_count int"
    return spark.createDataFrame(rows, schema)


BRONZE_TO_SILVER_BANKING_SQL = f"""
SELECT 'silver.transactions' AS __iceberg_table, unnest(after) FROM {TXN_CHANGES} WHERE after IS NOT NULL
"""


def bronze_to_silver_banking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banking changes to ``silver.transactions`` and ``silver.accounts`` (last-segment routing)."""
    lake = run_bronze_to_silver(spark, data_dir, (TXN_CHANGES, ACCOUNT_CHANGES), banking_routes())
    return lake.read("silver.transactions")


def bronze_frames_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw framed changes of permit documents to a silver table that grows with their schema.

    Every frame is read with the schema version that wrote it. Columns that a
    later version adds are null in earlier rows, and widened ones keep all
    values. Rows go to the silver table and, under their message keys, to the
    silver topic.
    """
    run_dir = new_run_dir(spark, "frames-to-silver")
    lake = Lakehouse(spark, f"{run_dir}/lakehouse")
    route = permit_routes((DOCUMENT_TOPIC,))[0]
    drain(start_framed_silver_job(
        file_stream(spark, table_path(data_dir, DOCUMENT_FRAMES)), route, lake, f"{run_dir}/topics",
        f"{run_dir}/checkpoint", lambda: load_registry(spark, data_dir, CHANGE_SCHEMAS)))
    return lake.read(route.table_id)


def silver_avro_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver rows of all permit and banking routes as framed Avro messages on their silver topics.

    One bronze-to-silver run over the five change tables; returns what it
    published, as the table sink reads it.
    """
    return read_topic(spark, publish_silver_topics(spark, data_dir)).select("topic", "key", "value")


def publish_silver_topics(spark: SparkSession, data_dir: str) -> str:
    """Run the bronze-to-silver job over all change tables; returns the folder of the topics it published."""
    run_dir = new_run_dir(spark, "silver-avro")
    run_bronze_to_silver(spark, data_dir, tuple(TABLE_TOPICS), permit_routes() + banking_routes(), run_dir,
                         registry=load_registry(spark, data_dir, CHANGE_SCHEMAS))
    return f"{run_dir}/topics"


PREVIEW_SQL = ("SELECT lpco_no, lpco_sn, lpco_cd, del_yn, last_mod_dttm FROM silver.tb_cb_lpco "
               "ORDER BY lpco_no, lpco_sn, last_mod_dttm LIMIT 10")

SILVER_TABLE_PREVIEW_SQL = f"""
SELECT after.LPCO_NO AS lpco_no, after.LPCO_SN AS lpco_sn, after.LPCO_CD AS lpco_cd, after.DEL_YN AS del_yn,
       after.LAST_MOD_DTTM AS last_mod_dttm
FROM {PERMIT_CHANGES} WHERE after IS NOT NULL ORDER BY 1, 2, 5 LIMIT 10
"""


def silver_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the permit silver table, queried by name with SQL after the job has run."""
    run_bronze_to_silver(spark, data_dir, (PERMIT_CHANGES,), permit_routes(("raw-TB_CB_LPCO",)))
    return spark.sql(PREVIEW_SQL)


def silver_catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver tables the bronze-to-silver jobs create: name, columns in order and row count."""
    run_dir = new_run_dir(spark, "silver-catalog")
    lake = run_bronze_to_silver(spark, data_dir, (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES),
                                permit_routes(), f"{run_dir}/permits")
    bank = run_bronze_to_silver(spark, data_dir, (TXN_CHANGES, ACCOUNT_CHANGES), banking_routes(),
                                f"{run_dir}/banking")
    rows = []
    for lh, routes in ((lake, permit_routes()), (bank, banking_routes())):
        for r in routes:
            if lh.exists(r.table_id):
                t = lh.read(r.table_id)
                rows.append((r.table_id, t.columns, t.count()))
    return spark.createDataFrame(rows, "table_name string, columns array<string>, rows bigint")


def route_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the permit job: per configured route, its targets and rows kept or dropped.

    Writes nothing. The route list is configuration, so it is a small frame
    joined to the per-topic counts of the bronze tables.
    """
    log = read_change_log(spark, data_dir, (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES))
    counts = log.groupBy("topic").agg(F.count_if("has_after").alias("rows_kept"),
                                      F.count_if(~F.col("has_after")).alias("rows_dropped"))
    routes = spark.createDataFrame([(t,) for t in PERMIT_ROUTE_TOPICS], "input_topic string")
    plan = routes.select(
        "input_topic",
        route_silver_topic("input_topic", PERMIT_PREFIX, PERMIT_STRIP, "full").alias("silver_topic"),
        route_table_id(route_source_table("input_topic", PERMIT_STRIP), "silver").alias("table_id"))
    return (plan.join(counts.withColumnRenamed("topic", "input_topic"), "input_topic", "left")
            .select("input_topic", "silver_topic", "table_id",
                    F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
                    F.coalesce("rows_dropped", F.lit(0)).cast("bigint").alias("rows_dropped")))


ROUTE_PREVIEW_SQL = f"""
WITH r(input_topic) AS (VALUES {", ".join(f"('{t}')" for t in PERMIT_ROUTE_TOPICS)}),
     log AS (SELECT topic, after IS NOT NULL AS a FROM {PERMIT_CHANGES}
             UNION ALL SELECT topic, after IS NOT NULL FROM {COMMODITY_CHANGES}
             UNION ALL SELECT topic, after IS NOT NULL FROM {MAPPING_CHANGES}),
     c AS (SELECT topic, count(*) FILTER (WHERE a) AS rows_kept, count(*) FILTER (WHERE NOT a) AS rows_dropped
           FROM log GROUP BY topic)
SELECT r.input_topic, '{PERMIT_PREFIX}' || substr(r.input_topic, 5) AS silver_topic,
       'silver.' || lower(substr(r.input_topic, 5)) AS table_id,
       coalesce(c.rows_kept, 0) AS rows_kept, coalesce(c.rows_dropped, 0) AS rows_dropped
FROM r LEFT JOIN c ON c.topic = r.input_topic
"""


ROUTED_SINK_TRIGGER = "60 seconds"


def routed_sink_handler(lake: Lakehouse, table_id: str, patterns: dict[str, str]):
    """Per batch: silver rows of one route, sent to every table whose pattern matches their routing field."""
    def handle(batch: DataFrame, cid: str) -> None:
        silver_rows = to_silver(batch, table_id)
        targeted = silver_rows.withColumn("_target", F.explode(route_by_field(SILVER_TABLE_COLUMN, patterns)))
        targeted = targeted.persist()
        try:
            for target in [r[0] for r in targeted.select("_target").distinct().collect()]:
                lake.commit(targeted.where(F.col("_target") == target).drop("_target"), target, cid, evolve=True)
        finally:
            targeted.unpersist()
    return handle


def routed_table_sink(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Silver permit rows written to every table whose pattern matches their routing field.

    Each configured table takes rows whose ``__iceberg_table`` matches its
    whole name; unmatched rows go nowhere. Tables are created from the data's
    schema and columns match ignoring case. Live, each source commits on a
    60-second trigger; here the streams drain what is available. Returns
    rows written per configured table.
    """
    run_dir = new_run_dir(spark, "routed-sink")
    lake = Lakehouse(spark, f"{run_dir}/lakehouse")
    tables = [r.table_id for r in permit_routes()]
    patterns = {t: t.replace(".", r"\.") for t in tables}
    queries = []
    for t in (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES):
        route = route_for(TABLE_TOPICS[t], PERMIT_PREFIX, PERMIT_STRIP)
        stream = file_stream(spark, table_path(data_dir, t)).select("after")
        queries.append(run_batches(stream, routed_sink_handler(lake, route.table_id, patterns),
                                   f"{run_dir}/checkpoint-{t}", available_now, ROUTED_SINK_TRIGGER))
    for q in queries:
        drain(q)
    rows = [(t, lake.read(t).count() if lake.exists(t) else 0) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


ROUTED_TABLE_SINK_SQL = f"""
WITH t(table_name) AS (VALUES {", ".join(f"('silver.{t[4:].lower()}')" for t in PERMIT_ROUTE_TOPICS)}),
     c AS (SELECT 'silver.' || lower(substr(topic, 5)) AS table_name, count(*) AS n FROM (
             SELECT topic FROM {PERMIT_CHANGES} WHERE after IS NOT NULL
             UNION ALL SELECT topic FROM {COMMODITY_CHANGES} WHERE after IS NOT NULL
             UNION ALL SELECT topic FROM {MAPPING_CHANGES} WHERE after IS NOT NULL) GROUP BY 1)
SELECT t.table_name, coalesce(c.n, 0) AS rows_written FROM t LEFT JOIN c USING (table_name)
"""


ENCODE_KEYS_SQL = f"""
SELECT kafka_partition, kafka_offset, encode(msg_key) AS key FROM {PERMIT_CHANGES} WHERE after IS NOT NULL
"""


def encode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each permit silver row's primary key as schemaless JSON bytes, as the capture connector keys it."""
    df = read_table(spark, data_dir, PERMIT_CHANGES).where(F.col("after").isNotNull())
    key = F.to_json(F.struct(F.col("after.LPCO_NO").alias("LPCO_NO"), F.col("after.LPCO_SN").alias("LPCO_SN")))
    return df.select("kafka_partition", "kafka_offset", key.cast("binary").alias("key"))

