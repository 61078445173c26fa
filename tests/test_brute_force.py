"""Queries without a SQL statement, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
from tidewater.functions.decimals import bytes_to_text
from tidewater.plans import banking, changelog, customers, current_state, feeds, messages, permits


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def registry(data_dir):
    return table(data_dir, "registry_schemas")


def test_encode_topic_is_identity(spark, data_dir):
    original = {(r["partition"], r["offset"]): bytes(r["value"]) for r in table(data_dir, "topic_frames")
                if r["topic"] == "mor.tax.payments" and r["value"] is not None}
    rows = messages.encode_topic(spark, data_dir).collect()
    assert rows
    assert all(bytes(r["value"]) == original[(r["partition"], r["offset"])] for r in rows)


def test_mapping_current_rules(spark, data_dir):
    def num(v):
        if v is None:
            return None
        t = bytes_to_text(v["value"], v["scale"])
        if "." in t:
            t = t.rstrip("0").rstrip(".")
        return "0" if t == "-0" else t

    latest = {}
    for r in table(data_dir, "mapping_changes"):
        img = r["after"] if r["after"] is not None else r["before"]
        k = num(img["LPCO_MPNG_ID"]) if img else None
        if k is None:
            continue
        if k not in latest or r["kafka_offset"] > latest[k]["kafka_offset"]:
            latest[k] = r
    want = set()
    for k, r in latest.items():
        a = r["after"]
        if a is None or a["USE_YN"] != "Y" or a["DEL_YN"] != "N":
            continue
        so = a["SORT_ORD"]
        want.add((k, a["LPCO_CD"], a["CMDT_HS_CD"], a["VALD_STRT_DT"], a["VALD_END_DT"],
                  bytes_to_text(so["value"], so["scale"]) if so else None, r["kafka_offset"]))
    got = {tuple(r) for r in current_state.mapping_current_rules(spark, data_dir).collect()}
    assert got == want


def test_permit_application_components(spark, data_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    permits_seen = set()
    for t in ("permit_changes", "commodity_changes"):
        for r in table(data_dir, t):
            for img in (r["before"], r["after"]):
                if img and img["LPCO_NO"] is not None:
                    permits_seen.add(img["LPCO_NO"])
                    find(("p", img["LPCO_NO"]))
                    if img["APFM_REFNO"] is not None:
                        parent[find(("p", img["LPCO_NO"]))] = find(("a", img["APFM_REFNO"]))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        ps = sorted(n[1] for n in members if n[0] == "p")
        apps = sum(1 for n in members if n[0] == "a")
        for p in ps:
            want[p] = (ps[0], len(ps), apps)
    got = {r["lpco_no"]: (r["component"], r["permits"], r["applications"])
           for r in permits.permit_application_components(spark, data_dir).collect()}
    assert got == want


def _rank_ok(values, reported, q, n):
    s = sorted(values)
    assert reported in s
    target = math.ceil(q * n)
    lo = s.index(reported) + 1
    hi = len(s) - s[::-1].index(reported)
    assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_capture_lag_quantiles(spark, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("permit_changes", "commodity_changes", "mapping_changes", "account_changes", "txn_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    lags = defaultdict(list)
    for tbl, lag in con.execute(f"SELECT source_table, epoch_us(kafka_timestamp) // 1000 - source_ts_ms "
                                f"FROM ({changelog.DISTINCT_LOG_SQL})").fetchall():
        lags[tbl].append(lag)
    for r in changelog.approx_capture_lag_quantiles(spark, data_dir).collect():
        vals = lags[r["source_table"]]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            _rank_ok(vals, r[col], q, len(vals))


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    exact = defaultdict(set)
    msgs = defaultdict(set)
    for t in ("permit_changes", "commodity_changes", "mapping_changes", "account_changes", "txn_changes"):
        for r in table(data_dir, t):
            import datetime as dt
            day = dt.datetime.fromtimestamp(r["source"]["ts_ms"] / 1000, dt.timezone.utc).date()
            exact[(r["topic"], day)].add(r["msg_key"])
            msgs[(r["topic"], day)].add((r["kafka_partition"], r["kafka_offset"]))
    got = {(r["topic"], r["day"]): (r["keys_est"], r["changes"])
           for r in changelog.approx_distinct_keys_daily(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, (est, changes) in got.items():
        assert abs(est - len(exact[k])) <= 0.05 * len(exact[k])
        assert changes == len(msgs[k])


def test_approx_heavy_counterparties_are_exact_top_ten(spark, data_dir):
    seen = {}
    for r in table(data_dir, "txn_changes"):
        if r["after"] is not None:
            seen[(r["kafka_partition"], r["kafka_offset"])] = r["after"]["counterparty"]
    counts = Counter(c.strip(" ") for c in seen.values() if c is not None and c.strip(" "))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["counterparty"], r["count_est"]) for r in banking.approx_heavy_counterparties(spark, data_dir).collect()]
    assert sorted(got) == sorted((k, float(v)) for k, v in want)


def test_bronze_json_schema_discovery(spark, data_dir):
    def kind(v):
        return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(
            type(v), "number")

    types, lines = defaultdict(set), Counter()
    invalid = 0
    for r in table(data_dir, "customer_bronze"):
        try:
            doc = json.loads(r["line"])
        except ValueError:
            invalid += 1
            continue
        found = {}

        def walk(obj, prefix):
            for k, v in obj.items():
                p = f"{prefix}.{k}" if prefix else k
                found.setdefault(p, set()).add(kind(v))
                if isinstance(v, dict):
                    walk(v, p)
        if isinstance(doc, dict):
            walk(doc, "")
        for p, ts in found.items():
            types[p] |= ts
            lines[p] += 1
    want = {p: (sorted(types[p]), lines[p]) for p in types}
    if invalid:
        want["<invalid>"] = ([], invalid)
    got = {r["path"]: (list(r["types"]), r["lines"])
           for r in customers.bronze_json_schema_discovery(spark, data_dir).collect()}
    assert got == want


def test_stream_unify_publishes_every_event(spark, data_dir):
    from tidewater.sinks.topics import read_topic
    from tidewater.sinks.tables import Lakehouse

    run_dir = feeds.stream_unify_agency_feeds(spark, data_dir)
    published = read_topic(spark, f"{run_dir}/topics", "gov.aggregates.enriched")
    from tidewater.operators.feeds import unified_events
    from tidewater.sources.tables import load_registry, read_frames

    assert published.count() == unified_events(read_frames(spark, data_dir), load_registry(spark, data_dir)).count()
    quarantined = Lakehouse(spark, f"{run_dir}/lakehouse").read("quarantine.feed_messages")
    assert quarantined.count() == feeds.decode_quarantine(spark, data_dir).count()


def test_read_bronze_lines(spark, tmp_path):
    # made-up change lines for the test, one of them truncated
    folder = tmp_path / "bronze" / "2024" / "01"
    folder.mkdir(parents=True)
    (folder / "part-0.json").write_text('{"op":"c","after":{"id":1}}\n{"op":"u","after"\n')
    from tidewater.sources.bronze_json import read_bronze_lines

    rows = read_bronze_lines(spark, f"{tmp_path}/bronze/*/*/*.json").collect()
    assert len(rows) == 2 and all(r["path"].endswith("part-0.json") for r in rows)
