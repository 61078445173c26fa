"""Reports over message keys and values, against plain versions of them."""

from __future__ import annotations

import base64
import json
import math

from pyspark.sql import functions as F

from tidewater.functions.decimals import bytes_to_text
from tidewater.plans import banking, messages, permits
from tidewater.plans.current_state import current_txns
from tidewater.sources.tables import read_frames, read_table


def readable(value):
    """Parsed JSON with objects of just a scale and a base64 value as decimal text."""
    if isinstance(value, dict):
        if set(value) == {"scale", "value"}:
            return bytes_to_text(base64.b64decode(value["value"]), value["scale"])
        return {k: readable(v) for k, v in value.items()}
    return [readable(v) for v in value] if isinstance(value, list) else value


def key_of(raw):
    """(kind, content) of a message key."""
    if raw is None:
        return "null", None
    try:
        text = bytes(raw).decode()
    except UnicodeDecodeError:
        return "bytes", {"__bytes__": base64.b64encode(raw).decode()}
    try:
        return "json", readable(json.loads(text))
    except json.JSONDecodeError:
        return "text", text


def test_keys_are_readable(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        want = {(r["topic"], r["partition"], r["offset"]): key_of(r["key"]) for r in read_frames(spark, folder).collect()}
        got = {(r["topic"], r["partition"], r["offset"]): (r["key_kind"], r["key_text"] if r["key_kind"] in ("null", "text")
                                                           else json.loads(r["key_text"]))
               for r in messages.decode_keys(spark, folder).collect()}
        assert got == want and {k for k, _ in got.values()} >= {"text", "json"}


def test_mapping_keys_and_decimals(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = {(r["kafka_partition"], r["kafka_offset"]): r for r in read_table(spark, folder, "mapping_changes").collect()}
        keys = permits.json_key_decimals(spark, folder).collect()
        assert {(r[0], r[1]): json.loads(r[2]) for r in keys} == {k: readable(json.loads(r["msg_key"])) for k, r in rows.items()}
        text = {(r[0], r[1]): (r[2], r[3]) for r in permits.variable_scale_decimals(spark, folder).collect()}
        assert text == {k: tuple(x and bytes_to_text(x["value"], x["scale"]) for x in (r["after"]["LPCO_MPNG_ID"], r["after"]["SORT_ORD"]))
                        for k, r in rows.items() if r["after"]}


def test_topic_dump_has_every_message(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        source = read_frames(spark, folder).where(F.col("topic") == messages.DUMP_TOPIC)
        dump = messages.topic_dump(spark, folder).collect()
        assert len(dump) == source.count()
        values = {(r["partition"], r["offset"]): r["value"] for r in source.collect()}
        for r in dump:
            raw = values[r["partition"], r["offset"]]
            assert (r["value"] is not None) + (r["value_raw_b64"] is not None) == (raw is not None)
            assert (r["value_raw_b64"] is None) == (r["value_decode_error"] is None)
            if r["value_raw_b64"] is not None:
                assert base64.b64decode(r["value_raw_b64"]) == bytes(raw)
            elif raw is not None:
                record = json.loads(r["value"])
                assert list(record) == ["permitId", "companyName", "commodity", "valueUsd", "issuedAt"]
                assert isinstance(record["issuedAt"], int) and record["permitId"].encode() in bytes(raw)


def test_amount_quantiles_are_near_the_exact_ones(spark, data_dir):
    amounts = {}
    for r in current_txns(spark, data_dir).collect():
        if (r["after"]["status"] or "").strip().upper() == "POSTED" and r["after"]["amount_etb"] is not None:
            amounts.setdefault(r["after"]["channel"], []).append(float(r["after"]["amount_etb"]))
    for channel, n, median, high in banking.approx_amount_quantiles_by_channel(spark, data_dir).collect():
        values = sorted(amounts.pop(channel))
        assert n == len(values)
        for found, share in ((median, 0.5), (high, 0.95)):
            ranks = [i for i, v in enumerate(values, 1) if v == found]
            assert ranks and min(abs(i - math.ceil(share * n)) for i in ranks) <= max(0.01 * n, 1)
    assert not amounts
