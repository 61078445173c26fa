"""Initial snapshot of a source table as change envelopes.

An initial capture emits every existing row as a snapshot read (``op = 'r'``)
with a null ``before`` before it streams changes. Here the table is any
DataFrame, typically a partitioned JDBC read, so the snapshot is as parallel
as the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Parallel JDBC read split into ``num_partitions`` ranges of ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


def snapshot_envelopes(table: DataFrame, ts_ms=None) -> DataFrame:
    """One envelope per row: ``before`` null, ``after`` the row, ``op`` ``r``.

    ``ts_ms`` (a column or value) stamps the capture time; by default the
    envelope carries the time the snapshot ran.
    """
    row = F.struct(*[F.col(c) for c in table.columns])
    ts = F.unix_millis(F.current_timestamp()) if ts_ms is None else (
        ts_ms if not isinstance(ts_ms, (int, str)) else F.lit(ts_ms))
    return table.select(
        F.lit(None).cast(row_type(table)).alias("before"),
        row.alias("after"),
        F.lit("r").alias("op"),
        ts.cast("bigint").alias("ts_ms"))


def row_type(table: DataFrame):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in table.schema.fields])
