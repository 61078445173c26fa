"""Bronze JSON change files: one change envelope per line under a folder glob."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_bronze_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Lines of the JSON files matching ``glob`` with the file each came from: ``path``, ``line``.

    Lines stay text so that invalid lines survive to be counted; parsing is
    ``try_parse_json`` in the jobs, which also works on a ``(path, line)`` table.
    """
    return spark.read.text(glob).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_bronze_json(spark: SparkSession, glob: str, schema=None) -> DataFrame:
    """Envelopes of the JSON files matching ``glob``, with an inferred or given schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(glob)
