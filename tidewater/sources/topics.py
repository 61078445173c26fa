"""Broker topics as message frames: key, value, topic, partition, offset, timestamp.

Every job in this library takes message frames as a DataFrame, so a topic
can come from a broker (``format('kafka')``, when its connector is on the
classpath) or from a Parquet folder of frames partitioned by topic. Both
give the same columns, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def broker_frames(spark: SparkSession, bootstrap_servers: str, topics: list[str] | None = None,
                  pattern: str | None = None, starting_offsets: str = "earliest", stream: bool = True,
                  options: dict | None = None) -> DataFrame:
    """Frames of the listed topics, or of every topic whose whole name matches ``pattern``.

    Reads from the earliest offset by default. Needs the Kafka connector;
    ``subscribePattern`` matches whole topic names, like the include lists.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or pattern")
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option("subscribePattern", pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*FRAME_COLUMNS)


def folder_frames(spark: SparkSession, path: str, pattern: str | None = None, stream: bool = False) -> DataFrame:
    """Frames stored as Parquet; with ``pattern``, only topics whose whole name matches it."""
    if stream:
        from tidewater.streaming.runtime import file_stream

        df = file_stream(spark, path)
    else:
        df = spark.read.parquet(path)
    if pattern is not None:
        df = df.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return df.select(*FRAME_COLUMNS)
