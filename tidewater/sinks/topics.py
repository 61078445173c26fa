"""Topic sink: keyed messages in a topic-partitioned Parquet folder.

Where no broker is attached, a topic is the folder ``topic=<name>`` below a
root, with one sub-folder per commit so that a retried batch replaces its
own messages. With a broker, the same key/value frame goes to
``writeStream.format('kafka')`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_or_empty

MESSAGE_SCHEMA = "key binary, value binary, topic string, commit string"


def publish(df: DataFrame, root: str, topic: str, key: Column, value: Column, commit_id: str) -> None:
    """Write (key, value) messages of one batch to ``topic``; a retry of the batch replaces it."""
    out = df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))
    out.write.mode("overwrite").parquet(f"{root.rstrip('/')}/topic={topic}/commit={commit_id}")


def read_topic(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Messages of a topic folder (or of all topics) with ``topic`` and ``commit`` columns; none if nothing was published."""
    df = read_or_empty(spark, root, MESSAGE_SCHEMA)
    return df if topic is None else df.where(F.col("topic") == topic)
