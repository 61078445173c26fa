"""Audits of the change log and customer profiles, against plain versions of them."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck
from tidewater.functions.decimals import bytes_to_text
from tidewater.operators.ranges import exact_quantile, least_covering
from tidewater.plans import audits, customers
from tidewater.sources.tables import read_table


def plain_breaks(rows, key):
    """Walk every row's changes in offset order."""
    seen, out = {}, []
    for r in sorted({(r["topic"], r["kafka_partition"], r["kafka_offset"]): r for r in rows}.values(),
                    key=lambda r: r["kafka_offset"]):
        image = r["after"] or r["before"]
        parts = [image[k] if image else None for k in key]
        parts = [p if not isinstance(p, tuple) else bytes_to_text(p["value"], p["scale"]) for p in parts]
        if None in parts:
            continue
        if key == ("LPCO_MPNG_ID",):
            parts = [parts[0].rstrip("0").rstrip(".") if "." in parts[0] else parts[0]]
        at = (r["topic"], r["kafka_partition"], *parts)
        last = seen.get(at)
        if last and r["op"] != "r" and r["before"] != last["after"]:
            out.append((r["topic"], r["kafka_partition"], r["kafka_offset"], last["kafka_offset"], r["op"], last["op"], r["msg_key"]))
        seen[at] = r
    return out


def test_lost_changes_are_found(spark, data_dir, odd_dir, monkeypatch):
    for folder, bucket in ((data_dir, 1 << 16), (odd_dir, 50)):
        monkeypatch.setattr(audits, "OFFSET_BUCKET", bucket)
        want = [x for t, k in audits.ROW_KEYS.items() for x in plain_breaks(read_table(spark, folder, t).collect(), k)]
        assert sorted(map(tuple, audits.change_chain_audit(spark, folder).collect())) == sorted(want)


def test_a_removed_change_breaks_the_chain(spark, data_dir):
    changes = read_table(spark, data_dir, "permit_changes")
    before = {r["kafka_offset"] for r in audits.broken_chains(changes, ("LPCO_NO", "LPCO_SN")).collect()}
    hot = changes.where("after.LPCO_NO = 'LP000000000001' and op = 'u' and not before <=> after").select("kafka_offset").distinct()
    lost = sorted(r[0] for r in hot.collect())[3]
    after = audits.broken_chains(changes.where(F.col("kafka_offset") != lost), ("LPCO_NO", "LPCO_SN")).collect()
    assert [r for r in after if r["kafka_offset"] not in before and r["previous_offset"] < lost < r["kafka_offset"]]


def test_changed_fields_turn_before_into_after(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        edits = defaultdict(dict)
        for r in audits.permit_field_audit(spark, folder).collect():
            assert r["field"] not in edits[r["kafka_partition"], r["kafka_offset"]]
            edits[r["kafka_partition"], r["kafka_offset"]][r["field"]] = (r["old_value"], r["new_value"])
        rows = read_table(spark, folder, "permit_changes").where("before is not null and after is not null").collect()
        for r in rows:
            changed = edits.get((r["kafka_partition"], r["kafka_offset"]), {})
            for name, old, new in zip(r["after"].__fields__, r["before"], r["after"], strict=True):
                assert changed.get(name) == (None if old == new else tuple(v if v is None else str(v) for v in (old, new)))
        assert edits


def test_latencies_match_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_matches_sql(audits.permit_route_latency(spark, folder), duck(folder), audits.PERMIT_ROUTE_LATENCY_SQL, folder)


def test_overlapping_commits_and_pending_messages(spark):
    start = datetime(2024, 1, 1)
    messages = spark.createDataFrame([("a", 0, i, start) for i in (0, 5, 6, 7, 99, 1000)] + [("a", 1, 5, start)],
                                     "table_name string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp")
    ranges = [(0, 6, 30), (6, 7, 20), (5, 99, 40), (5, 5, 35), (8, 3, 1)]  # the last covers nothing
    commits = spark.createDataFrame([("a", 0, x, y, start + timedelta(microseconds=1000 * s - 1)) for x, y, s in ranges],
                                    "table_name string, kafka_partition int, first_offset long, last_offset long, committed_at timestamp")
    found = least_covering(messages, commits, ["table_name", "kafka_partition"], "kafka_offset", "first_offset", "last_offset",
                           "committed_at").collect()
    got = {(r["kafka_partition"], r["kafka_offset"]): r["committed_at"] and round((r["committed_at"] - start).total_seconds() * 1e3)
           for r in found}
    assert got == {(0, 0): 30, (0, 5): 30, (0, 6): 20, (0, 7): 20, (0, 99): 40, (0, 1000): None, (1, 5): None}
    report = {r["table_name"]: tuple(r)[1:] for r in audits.route_latencies(messages, commits, ["a", "b"]).collect()}
    assert report == {"a": (7, 2, 19, 27.0, 39, 39), "b": (0, 0, None, None, None, None)}


def test_quantiles_are_exact(spark):
    values = [(i % 2, (i * 7919) % 1000 - 300) for i in range(401)]
    rows = spark.createDataFrame(values, "k int, v long")
    for percent in (1, 50, 95, 100):
        got = dict(map(tuple, exact_quantile(rows, ["k"], "v", percent, "q", block=64).collect()))
        for k in (0, 1):
            mine = sorted(v for key, v in values if key == k)
            assert got[k] == next(v for i, v in enumerate(mine, 1) if i * 100 >= percent * len(mine))


def test_profiles_match_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        profiles = customers.customer_profile(spark, folder)
        assert_matches_sql(profiles, duck(folder), customers.CUSTOMER_PROFILE_SQL, folder)
        assert not profiles.where("accounts = 0").isEmpty()
