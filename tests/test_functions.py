"""Edge cases of the column functions, the Avro codec and the envelope operators."""

from __future__ import annotations

import base64
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidewater.functions.conversions import change_time, micros_iso_text
from tidewater.functions.decimals import bytes_to_text, json_key_decimals, normalized_number, vsd_text
from tidewater.functions.routing import (route_archive_table, route_regex, route_silver_topic,
                                         route_source_table, route_table_id)
from tidewater.operators.changes import captured, extract_after, latest_per_key, to_silver
from tidewater.operators.frames import decode_frames, encode_frames, key_kind, probe_frames


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col.alias("r")).first()["r"]


# ---------------------------------------------------------------- routing

def test_route_regex(spark):
    assert one(spark, route_regex(F.col("x")), "oracle_esw.ESW.T") == "raw-T"
    assert one(spark, route_regex(F.col("x")), "oracle_esw") == "oracle_esw"


def test_route_silver_topic(spark):
    assert one(spark, route_silver_topic(F.col("x"), "silver.oracle_esw.", "raw-", "full"), "raw-T") == \
        "silver.oracle_esw.T"
    for topic, want in (("pg1.bank.accounts", "silver.accounts"), ("abc", "silver.abc"), ("a.b.", "silver.a.b.")):
        assert one(spark, route_silver_topic(F.col("x"), "silver.", None, "LAST-SEGMENT"), topic) == want


def test_route_source_table_and_table_id(spark):
    assert one(spark, route_source_table(F.col("x"), "raw-"), "raw-raw-T") == "T"
    assert one(spark, route_source_table(F.col("x"), None), "raw-raw-T") == "raw-T"
    assert one(spark, route_table_id(F.col("x"), ""), "TB_X") == "silver.tb_x"
    assert one(spark, route_table_id(F.col("x"), "Gold"), "TB_X") == "Gold.tb_x"


@pytest.mark.parametrize("topic,want", [("silver.oracle_esw.TB_CB_LPCO", "oracle_esw_tb_cb_lpco"),
                                        ("raw--T", "raw_t"), ("silver.a..b", "a__b")])
def test_route_archive_table(spark, topic, want):
    assert one(spark, route_archive_table(F.col("x")), topic) == want


# ---------------------------------------------------------------- capture filter

@pytest.mark.parametrize("schema,table,kept", [
    ("ESW", "TB_CB_LPCO", True), ("ESWTEST.ESW", "TB_CB_LPCO_CMNT", True), ("ESW", "TB_CB_LPCO_CMDT_X", True),
    ("ESW", "TB_CB_LPCO_CMDT", False), ("ESW", "TB_CB_LPCOX", False)])
def test_capture_filter_oracle(spark, schema, table, kept):
    df = spark.createDataFrame([("oracle", schema, table)], "source_connector string, source_schema string, "
                                                           "source_table string")
    assert df.select(captured().alias("k")).first()["k"] is kept


# ---------------------------------------------------------------- decimals and times

@pytest.mark.parametrize("scale,hexv,want", [
    (2, "3039", "123.45"), (2, "CFC7", "-123.45"), (2, "64", "1.00"), (0, "FF", "-1"), (0, "0080", "128"),
    (0, "", "0"), (0, "010000000000000000", "18446744073709551616"), (7, "01", "0.0000001"), (-2, "05", "500")])
def test_variable_scale_decimal(spark, scale, hexv, want):
    assert bytes_to_text(bytes.fromhex(hexv), scale) == want
    df = spark.createDataFrame([((scale, bytes.fromhex(hexv)),)], "v struct<scale:int,value:binary>")
    assert df.select(vsd_text("v").alias("t")).first()["t"] == want


def test_variable_scale_decimal_null(spark):
    df = spark.createDataFrame([(None,)], "v struct<scale:int,value:binary>")
    assert df.select(vsd_text("v").alias("t")).first()["t"] is None


def test_normalized_number(spark):
    for text, want in (("1.500", "1.5"), ("2.000", "2"), ("120", "120"), ("-0.00", "0")):
        assert one(spark, normalized_number(F.col("x")), text) == want


def test_json_key_decimals(spark):
    digits = "7" * 5000
    number = base64.b64encode(int(Decimal(digits)).to_bytes(2200, "big")).decode()
    for text, want in (
            ('{"ID":{"scale":0,"value":"AQ=="}}', '{"ID":"1"}'),
            ('{"ID":{"scale":0,"value":"!!"}}', '{"ID":{"scale":0,"value":"!!"}}'),
            ('[{"a": {"value":"AQ==","scale":2}, "b":1}]', '[{"a": "0.01", "b":1}]'),
            ('{"n":12345678901234567890.123,"s":"{\\"scale\\":0}"}', '{"n":12345678901234567890.123,"s":"{\\"scale\\":0}"}'),
            ('{"v":{"scale":0,"value":"%s"}}' % number, '{"v":"%s"}' % digits),
            ("USD/ETB", None), ('{"a":1} xyz', None), ('{"a":1}{"b":2}', None), ("1,2", None), ("", None), (None, None)):
        assert one(spark, json_key_decimals(F.col("x")), text) == want


@pytest.mark.parametrize("micros,want", [(1700000000000000, "2023-11-14T22:13:20+00:00"),
                                         (1700000000123456, "2023-11-14T22:13:20.123456+00:00")])
def test_micro_timestamps(spark, micros, want):
    assert one(spark, micros_iso_text(F.col("x")), micros, "bigint") == want


def test_change_time(spark):
    got = one(spark, F.date_format(change_time(F.col("x")), "yyyy-MM-dd HH:mm:ss"), 1700000000000, "bigint")
    assert got == "2023-11-14 22:13:20"


# ---------------------------------------------------------------- envelopes

ROW = "struct<k:bigint,V:string>"


def envelopes(spark, rows):
    return spark.createDataFrame(rows, f"kafka_offset bigint, op string, before {ROW}, after {ROW}")


def test_insert_update_delete_give_two_silver_rows(spark):
    df = envelopes(spark, [(1, "c", None, (1, "a")), (2, "u", (1, "a"), (1, "b")), (3, "d", (1, "b"), None)])
    out = to_silver(df, "silver.t")
    assert out.columns == ["__iceberg_table", "k", "v"]
    assert sorted(r["v"] for r in out.collect()) == ["a", "b"]


def test_latest_per_key_applies_deletes_and_revivals(spark):
    df = envelopes(spark, [(1, "c", None, (1, "a")), (3, "d", (1, "a"), None), (2, "u", (1, "a"), (1, "b")),
                           (4, "c", None, (2, "x")), (6, "u", (2, "x"), (2, "y")), (5, "d", (2, "x"), None),
                           (6, "u", (2, "x"), (2, "y"))])
    got = {r["k"]: (r["after"]["V"], r["change_offset"]) for r in latest_per_key(df, ["k"]).collect()}
    assert got == {2: ("y", 6)}


def test_extract_after_through_payload(spark):
    schema = f"payload struct<after:{ROW}>, after {ROW}"
    df = spark.createDataFrame([(None, (1, "root")), ((None,), (1, "root")), (((2, "inner"),), None)], schema)
    got = [r["a"] for r in df.select(extract_after(df).alias("a")).collect()]
    assert got[0]["V"] == "root" and got[1] is None and got[2]["V"] == "inner"


# ---------------------------------------------------------------- Avro frames

SCHEMA = '{"type":"record","name":"R","fields":[{"name":"a","type":"long"},{"name":"b","type":"string"}]}'
FRAME = bytes.fromhex("000000012C0E0278")


def frames(spark, values, topic="t"):
    return spark.createDataFrame([(None, v, topic, 0, i, None) for i, v in enumerate(values)],
                                 "key binary, value binary, topic string, partition int, offset bigint, "
                                 "timestamp timestamp")


def test_decode_and_encode_frames(spark):
    df = frames(spark, [FRAME, bytes.fromhex("FF"), None, b"", FRAME[:6]])
    out = decode_frames(df, {"t": {300: SCHEMA}}, 4).orderBy("offset").collect()
    assert out[0]["record"]["a"] == 7 and out[0]["schema_id"] == 300 and out[0]["decode_error"] is None
    assert out[1]["record"] is None and out[1]["decode_error"]
    assert out[2]["decode_error"] is None and out[2]["record"] is None
    assert out[3]["decode_error"] and out[4]["decode_error"]
    rows = decode_frames(df, {"t": {300: SCHEMA}}, 4).where("record IS NOT NULL").select("offset", "record")
    enc = encode_frames(rows, "record", SCHEMA, 300, 4).first()
    assert bytes(enc["value"]) == FRAME


def test_probe_frames_requires_whole_body(spark):
    df = frames(spark, [FRAME, bytes.fromhex("0E0278")])
    got = [r["header_len"] for r in probe_frames(df, {"t": SCHEMA}).orderBy("offset").collect()]
    assert got == [5, 0]


def test_readable_keys(spark):
    df = spark.createDataFrame([(b"abc",), (bytes.fromhex("FF"),), (None,), (b'{"k":{"scale":1,"value":"Cg=="}}',)],
                               "key binary")
    kind, text = key_kind("key")
    got = [(r["k"], r["t"]) for r in df.select(kind.alias("k"), text.alias("t")).collect()]
    assert got == [("text", "abc"), ("bytes", '{"__bytes__":"/w=="}'), ("null", None), ("json", '{"k":"1.0"}')]
    assert base64.b64decode("/w==") == b"\xff"


# ---------------------------------------------------------------- smaller building blocks

def test_select_image(spark):
    from tidewater.operators.changes import select_image

    df = envelopes(spark, [(1, "c", None, (1, "a")), (2, "d", (1, "a"), None)])
    assert [r[0] for r in select_image(df, "after").collect()][1] is None
    assert select_image(df, "before").collect()[1][0]["V"] == "a"
    assert select_image(df, "envelope").columns == ["envelope"]


def test_timestamp_inverses(spark):
    from tidewater.functions.conversions import (days_to_date, micros_to_timestamp, millis_to_timestamp,
                                                 timestamp_to_micros, timestamp_to_millis)

    df = spark.createDataFrame([(1700000000123456, 1700000000123, 19675)], "u bigint, m bigint, d int")
    r = df.select(timestamp_to_micros(micros_to_timestamp("u")).alias("u"),
                  timestamp_to_millis(millis_to_timestamp("m")).alias("m"),
                  F.unix_date(days_to_date("d")).alias("d")).first()
    assert (r["u"], r["m"], r["d"]) == (1700000000123456, 1700000000123, 19675)


def test_folder_frames_pattern(spark, data_dir):
    from tidewater.sources.topics import folder_frames

    got = {r[0] for r in folder_frames(spark, f"{data_dir}/topic_frames.parquet", r"silver\..*")
           .select("topic").distinct().collect()}
    assert got and all(t.startswith("silver.") for t in got)


def test_read_bronze_json(spark, tmp_path):
    from tidewater.sources.bronze_json import read_bronze_json

    # made-up change envelope for the test
    (tmp_path / "a.json").write_text('{"op":"c","after":{"id":7,"name":"x"},"ts_ms":1}\n')
    row = read_bronze_json(spark, f"{tmp_path}/*.json").first()
    assert row["after"]["id"] == 7 and row["op"] == "c"


def test_per_feed_normalisers_union_equals_one_pass(spark, data_dir):
    from tidewater.operators import feeds as fd
    from tidewater.sources.tables import load_registry, read_frames

    reg, frames = load_registry(spark, data_dir), read_frames(spark, data_dir)
    per_feed = fd.unify_feeds([
        fd.normalize_tax_payment(fd.decoded_feed(frames, reg, "mor.tax.payments")),
        fd.normalize_trade_permit(fd.decoded_feed(frames, reg, "ecc.trade.permits")),
        fd.normalize_transport_permit(fd.decoded_feed(frames, reg, "motri.transport.permits")),
        fd.normalize_fx_rate(fd.decoded_feed(frames, reg, "nbe.fx.rates")),
        fd.normalize_education_stat(fd.decoded_feed(frames, reg, "moe.education.stats"))])
    one_pass = fd.unified_events(frames, reg)
    assert per_feed.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(per_feed).count() == 0


def test_broker_frames_needs_topics_or_pattern(spark):
    from tidewater.sources.topics import broker_frames

    with pytest.raises(ValueError):
        broker_frames(spark, "localhost:9092")
    with pytest.raises(ValueError):
        broker_frames(spark, "localhost:9092", topics=["a"], pattern="a.*")


def test_snapshot_envelopes(spark):
    from tidewater.sources.snapshot import snapshot_envelopes

    table = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    env = snapshot_envelopes(table, ts_ms=1700000000000)
    rows = env.orderBy("after.id").collect()
    assert env.columns == ["before", "after", "op", "ts_ms"]
    assert [(r["before"], r["after"]["name"], r["op"], r["ts_ms"]) for r in rows] == \
        [(None, "a", "r", 1700000000000), (None, "b", "r", 1700000000000)]


def test_json_documents_are_whole_and_valid(spark):
    from tidewater.functions.conversions import json_document

    good = ['{"a":1,"a":2}', "1", ' "x" ', "null", "[]", '{"a":[{}]}']
    bad = ['{"a":1}] xyz', '{"a":1}} xyz', "", " ", "1,2", '1,"y":2', "{", "abc", '{"a":1} {"b":2}', "1]", "1}"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    found = rows.select("t", json_document("t").isNotNull().alias("ok")).collect()
    assert {r["t"] for r in found if r["ok"]} == set(good)


def test_decimals_with_odd_scales_stay_objects(spark):
    from tidewater.functions.decimals import replace_json_decimals

    for scale in ("99999999999999", "9" * 5000, "-2147483648"):
        text = f'{{"k":{{"scale":{scale},"value":"AQ=="}}}}'
        assert replace_json_decimals(text) == text
