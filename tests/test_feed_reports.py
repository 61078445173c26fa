"""Feed reports on messages made up for these tests and encoded here, with expected rows written by hand."""

from __future__ import annotations

import json
import struct
from datetime import date, datetime

import pytest

from tidewater.plans import feeds

TIME = {"type": "long", "logicalType": "timestamp-millis"}
FIELDS = {
    "mor.tax.payments": {"paymentId": "string", "tin": "string", "amount": "double", "currency": "string",
                         "paidAt": TIME},
    "ecc.trade.permits": {"permitId": "string", "companyName": "string", "commodity": "string", "valueUsd": "double",
                          "issuedAt": TIME},
    "motri.transport.permits": {"permitNo": "string", "vehiclePlate": "string", "route": "string", "validUntil": TIME},
    "nbe.fx.rates": {"asOf": TIME, "pair": "string", "rate": "double"},
    "moe.education.stats": {"schoolId": "string", "region": "string", "students": "int", "teachers": "int",
                            "reportedAt": TIME},
}


def at(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, month, day, hour, minute)


MESSAGES = {
    "mor.tax.payments": [
        ("P1", "A", 100.0, "ETB", at(6, 1, 10)),
        ("P1", "A", 150.0, "ETB", at(6, 1, 11)),  # replaces the first
        ("P2", "B", 150.0, "etb ", at(6, 1, 12)),
        ("P3", "A", 30.0, "USD", at(6, 2, 23, 59)),
        ("P4", "B", 20.0, "ETB", at(6, 2)),
        ("P5", "C", 170.0, "ETB", at(6, 2, 1))],
    "ecc.trade.permits": [
        ("T1", "Acme", "Coffee", 100.0, at(6, 1, 8)),
        ("T2", "Acme", " coffee ", 50.0, at(6, 1, 8)),
        ("T3", "Bo", "tea", 150.0, at(6, 1, 8)),
        ("T4", "Bo", "salt", 10.0, at(6, 1, 8)),
        ("T4", "Bo", "salt", 20.0, at(6, 1, 8))],
    "motri.transport.permits": [
        ("N1", "p1", "north", at(6, 1)),
        ("N2", "p2", "north", at(7, 1)),
        ("N3", "p3", "north", at(5, 31)),
        ("N4", "p4", "south", at(6, 2)),
        ("N4", "p4", "south", at(6, 11, 12)),
        ("N5", "p5", "south", at(6, 5)),
        ("N5", "p5", "south", at(8, 1))],
    "nbe.fx.rates": [
        (at(6, 1, 10), "USD/ETB", 50.0),
        (at(6, 1, 10, 30), "USD/ETB", 60.0),
        (at(6, 1, 10, 30), "USD/ETB", 55.0),  # same time, later message
        (at(6, 1, 9, 10), "USD/ETB", 40.0)],  # arrives late
    "moe.education.stats": [
        ("S1", "North", 100, 5, at(6, 1)),
        ("S1", "North", 200, 10, at(6, 3)),
        ("S1", "North", 999, 1, at(6, 2)),  # arrives late
        ("S2", "North", 50, 0, at(6, 1)),
        ("S3", "South", 30, 0, at(6, 1))],
}


def number(value: int) -> bytes:
    """A zigzag number of seven bits a byte, lowest first."""
    value = value * 2 if value >= 0 else -value * 2 - 1
    out = b""
    while value > 127:
        out += bytes([value & 127 | 128])
        value >>= 7
    return out + bytes([value])


def encoded(value) -> bytes:
    if isinstance(value, str):
        return number(len(value.encode())) + value.encode()
    if isinstance(value, float):
        return struct.pack("<d", value)
    if isinstance(value, datetime):
        return number(int((value - datetime(1970, 1, 1)).total_seconds() * 1000))
    return number(value)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    schemas, frames = [], []
    for schema_id, (topic, fields) in enumerate(FIELDS.items(), 1):
        record = {"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields.items()]}
        schemas.append((schema_id, "default", f"{topic}-value", 1, json.dumps(record)))
        values = [b"\0" + struct.pack(">q", schema_id) + b"".join(map(encoded, row)) for row in MESSAGES[topic]]
        values += [None, values[0][:-1], b"", values[0] + b"\0"]  # a tombstone and three damaged frames
        rows = [(b"k", v, topic, 0, offset, at(6, 1)) for offset, v in enumerate(values)]
        frames += rows + rows[-6:]  # the last ones are delivered twice
    spark.createDataFrame(schemas, "schema_id long, group_id string, artifact_id string, version int, "
                                   "schema_json string").write.parquet(f"{folder}/registry_schemas.parquet")
    spark.createDataFrame(frames, "key binary, value binary, topic string, partition int, offset long, "
                                  "timestamp timestamp").write.parquet(f"{folder}/topic_frames.parquet")
    return folder


EXPECTED = {
    feeds.tax_payments_daily: {(date(2025, 6, 1), "ETB", 2, 300.0, 2), (date(2025, 6, 2), "ETB", 2, 190.0, 2),
                               (date(2025, 6, 2), "USD", 1, 30.0, 1)},
    feeds.tax_top_payers: {(1, "B", 170.0, 2), (2, "C", 170.0, 1), (3, "A", 150.0, 1)},
    feeds.trade_value_by_commodity: {("coffee", 2, 150.0, 1, 1), ("tea", 1, 150.0, 1, 2), ("salt", 1, 20.0, 1, 3)},
    feeds.transport_permits_expiring: {("N1", "p1", "north", at(6, 1), 0), ("N4", "p4", "south", at(6, 11, 12), 10)},
    feeds.fx_latest_rate: {("USD/ETB", at(6, 1, 10, 30), 55.0, 4)},
    feeds.fx_hourly_rate_stats: {("USD/ETB", at(6, 1, 9), 1, 40.0, 40.0, 40.0, 40.0, 40.0),
                                 ("USD/ETB", at(6, 1, 10), 3, 50.0, 60.0, 50.0, 55.0, 55.0)},
    feeds.education_ratio_by_region: {("North", 2, 250, 10, 25.0), ("South", 1, 30, 0, None)},
    feeds.feed_events_per_hour: {
        ("MoR", at(6, 1, 10), 1), ("MoR", at(6, 1, 11), 1), ("MoR", at(6, 1, 12), 1), ("MoR", at(6, 2, 23), 1),
        ("MoR", at(6, 2), 1), ("MoR", at(6, 2, 1), 1), ("ECC", at(6, 1, 8), 5),
        ("MoTRI", at(6, 1), 1), ("MoTRI", at(7, 1), 1), ("MoTRI", at(5, 31), 1), ("MoTRI", at(6, 2), 1),
        ("MoTRI", at(6, 11, 12), 1), ("MoTRI", at(6, 5), 1), ("MoTRI", at(8, 1), 1),
        ("NBE", at(6, 1, 10), 3), ("NBE", at(6, 1, 9), 1),
        ("MoE", at(6, 1), 3), ("MoE", at(6, 2), 1), ("MoE", at(6, 3), 1)},
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report_gives_the_rows_worked_out_by_hand(spark, feed_dir, report):
    rows = [tuple(r) for r in report(spark, feed_dir).collect()]
    assert set(rows) == EXPECTED[report] and len(rows) == len(EXPECTED[report])


def test_damaged_frames_are_set_apart(spark, feed_dir):
    rows = {(r["topic"], r["offset"]) for r in feeds.decode_quarantine(spark, feed_dir).collect()}
    assert rows == {(t, len(m) + i) for t, m in MESSAGES.items() for i in (1, 2, 3)}
