"""Raw framed change messages: silver rows across schema versions, Avro on the silver topics, readable dumps."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import norm
from tidewater.functions.conversions import tagged, to_sql_types, to_wire_types
from tidewater.functions.decimals import decimals_as_text
from tidewater.plans import messages, silver
from tidewater.sources.tables import read_table

# A made-up table whose schema gains a column, widens it, and wraps its changes in a payload.
VSD = '{"type":"record","name":"D","fields":[{"name":"scale","type":"int"},{"name":"value","type":"bytes"}]}'


def envelope(extra: str, name: str = "E") -> str:
    image = f'{{"type":"record","name":"V","fields":[{{"name":"ID","type":{VSD}}},{{"name":"X_DTTM","type":"long"}}{extra}]}}'
    return (f'{{"type":"record","name":"{name}","fields":[{{"name":"before","type":["null",{image}]}},'
            '{"name":"after","type":["V","null"]},{"name":"op","type":"string"}]}')


SIZE = ',{{"name":"SZ","type":["null","{}"]}}'
VERSIONS = [envelope(""), envelope(SIZE.format("int")), envelope(SIZE.format("long")),
            '{"type":"record","name":"M","fields":[{"name":"payload","type":["null",' + envelope(SIZE.format("long")) + ']}]}']
REGISTRY = [{"artifact_id": "raw-T-value", "version": i, "schema_id": 10 + i, "schema_json": s}
            for i, s in enumerate(VERSIONS)]


def image(number: int, **more) -> dict:
    return {"ID": {"scale": 1, "value": bytes([number])}, "X_DTTM": 1_700_000_000_123_456 if number < 9 else 1 << 62, **more}


def frame_table(spark, values, start=0):
    rows = [(b'{"ID":1}', v, "raw-T", 0, start + i, datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_document_dump_has_a_row_per_message(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = messages.change_topic_dump(spark, folder)
        source = read_table(spark, folder, "document_frames")
        assert rows.count() == source.count()
        good = rows.where("value_decode_error is null and envelope is not null").collect()
        assert good and all(set(json.loads(r["envelope"])) == {"before", "after", "source", "op", "ts_ms"} or
                            json.loads(r["envelope"]) == {"payload": None} for r in good)
        assert rows.where("value_decode_error is not null").count() == rows.where("value_raw_b64 is not null").count() > 0


def test_decimals_at_any_depth(spark):
    vsd = "struct<scale:int,value:binary>"
    df = spark.createDataFrame(
        [((1, b"\x0f"), {"n": (0, b""), "m": 5}, [(2, b"\xff"), None], [{"d": (-1, b"\x02")}], "x"), (None,) * 5],
        f"a {vsd}, b struct<n:{vsd},m:int>, c array<{vsd}>, d array<struct<d:{vsd}>>, e string")
    first, second = decimals_as_text(df).orderBy(F.col("e").desc()).collect()
    assert first.asDict(recursive=True) == {"a": "1.5", "b": {"n": "0", "m": 5}, "c": ["-0.01", None], "d": [{"d": "20"}], "e": "x"}
    assert tuple(second) == (None,) * 5
    assert decimals_as_text(df.select("e")).schema == df.select("e").schema


def test_wire_types_convert_by_their_tags(spark):
    record = T.StructType([T.StructField("D", T.IntegerType(), metadata={"connect.name": "io.debezium.time.Date"}),
                           T.StructField("t", T.LongType(), metadata={"connect.name": "io.debezium.time.MicroTimestamp"})])
    rows = tagged(spark.createDataFrame([(1, 1_000_001, 7), (None, None, 8)], "d int, t long, n long"), record)
    nested = rows.select(F.struct(*rows.columns).alias("s"), "n")
    converted = to_sql_types(nested)
    day, time, n = converted.orderBy("n").first()["s"]
    assert (str(day), n) == ("1970-01-02", 7)
    assert time.astimezone(timezone.utc) == datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=1_000_001)
    assert to_wire_types(converted).collect() == nested.collect()
