"""Readers for the bronze change tables, message frames and schema registry."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The bronze change-envelope tables, one per captured source table.
PERMIT_CHANGES = "permit_changes"
COMMODITY_CHANGES = "commodity_changes"
MAPPING_CHANGES = "mapping_changes"
ACCOUNT_CHANGES = "account_changes"
TXN_CHANGES = "txn_changes"
CHANGE_TABLES = (PERMIT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES, ACCOUNT_CHANGES, TXN_CHANGES)

TOPIC_FRAMES = "topic_frames"
REGISTRY_SCHEMAS = "registry_schemas"
CUSTOMER_BRONZE = "customer_bronze"

# Raw framed changes of documents attached to permits, and the schemas of change and silver topics.
DOCUMENT_FRAMES = "document_frames"
DOCUMENT_TOPIC = "raw-TB_CB_LPCO_ATTCH_DOC"
CHANGE_SCHEMAS = "change_schemas"
# Which source offsets each commit of the silver permit tables covers.
SILVER_COMMITS = "silver_commits"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (preparing the session on first use)."""
    from tidewater.session import prepare

    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def change_header(df: DataFrame) -> DataFrame:
    """Project the envelope fields every change table shares.

    Oracle and Postgres envelopes carry different ``source`` structs, so a
    union of change tables keeps only the common metadata plus image flags.
    """
    return df.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "msg_key", "op",
        "ts_ms",
        F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("source.connector").alias("source_connector"),
        F.col("source.name").alias("source_name"),
        F.col("source.schema").alias("source_schema"),
        F.col("source.table").alias("source_table"),
        F.col("source.snapshot").alias("source_snapshot"),
        F.col("after").isNotNull().alias("has_after"),
        F.col("before").isNotNull().alias("has_before"),
    )


def read_change_log(spark: SparkSession, data_dir: str,
                    tables: tuple[str, ...] = CHANGE_TABLES) -> DataFrame:
    """Union of the envelope headers of several change tables."""
    parts = [change_header(read_table(spark, data_dir, t)) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broker messages: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, data_dir, TOPIC_FRAMES)


def load_registry(spark: SparkSession, data_dir: str, table: str = REGISTRY_SCHEMAS) -> list[dict]:
    """A schema registry as a list of dicts: one row per schema version, which does not grow with the data."""
    return [r.asDict() for r in read_table(spark, data_dir, table).collect()]


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``; no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
