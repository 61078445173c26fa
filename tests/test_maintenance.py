"""Rewrites of lakehouse tables, backfill, erasure, and the reports that came with them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, duck, norm
from tidewater.plans import banking, customers, maintenance, messages, permits
from tidewater.plans.current_state import commodity_current_state, permit_current_state
from tidewater.sinks.tables import Lakehouse
from tidewater.sources.tables import SILVER_COMMITS, read_table


@pytest.mark.parametrize("job, sql", [
    (maintenance.silver_backfill, maintenance.SILVER_BACKFILL_SQL),
    (customers.erase_deleted_customers, customers.ERASE_DELETED_CUSTOMERS_SQL),
    (banking.restated_daily_totals, banking.RESTATED_DAILY_TOTALS_SQL)])
def test_reports_match_sql(spark, data_dir, odd_dir, job, sql):
    for folder in (data_dir, odd_dir):
        assert_matches_sql(job(spark, folder), duck(folder), sql, f"{job.__name__} {os.path.basename(folder)}")


def test_backfill_appends_missing_rows_once(spark, data_dir, tmp_path):
    changes = {silver: read_table(spark, data_dir, t) for t, silver in maintenance.ROUTE_TABLES.items()}
    commits, lake = read_table(spark, data_dir, SILVER_COMMITS), Lakehouse(spark, str(tmp_path / "lake"))
    missing = maintenance.backfill(changes, commits, lake)
    want = {r["table_name"]: r["count"] for r in missing.groupBy("table_name").count().collect()}
    assert want and {t: lake.read(t).count() for t in want} == want
    assert maintenance.backfill(changes, commits, lake).isEmpty()
    assert {t: lake.read(t).count() for t in want} == want


def test_compaction_keeps_rows_and_jobs_go_on(spark, tmp_path):
    lake, table = Lakehouse(spark, str(tmp_path / "lake")), "compacted.t"
    for batch in range(5):
        lake.commit(spark.range(batch, batch + 3).repartition(2), table, f"job-{batch:08d}")
    reader = lake.read(table)
    before = sorted(r[0] for r in reader.collect())
    assert lake.compact(table) == (10, 1) and lake.compact(table) == (1, 1)
    assert sorted(r[0] for r in lake.read(table).collect()) == before == sorted(r[0] for r in reader.collect())
    for writer in (lake, Lakehouse(spark, str(tmp_path / "lake"))):
        writer.commit(spark.range(4, 7), table, "job-00000004")  # a replay of a merged batch
        writer.commit(spark.range(50, 51), table, "job-00000005")
    assert sorted(r[0] for r in lake.read(table).collect()) == [*before, 50]
    wider = spark.range(60, 61).withColumn("more", F.lit("x"))
    lake.commit(wider, table, "job-00000006", evolve=True)
    assert lake.read(table).count() == len(before) + 2


def test_compaction_reads_files_without_a_shuffle(spark, tmp_path, monkeypatch):
    lake, table, found = Lakehouse(spark, str(tmp_path / "lake")), "compacted.u", []
    for batch in range(2):
        lake.commit(spark.range(3), table, f"job-{batch:08d}")
    monkeypatch.setattr(lake, "rewrite", lambda table_id, rows, *files: found.append((rows, files)))
    lake.compact(table)
    [(rows, files)] = found
    assert not files and "Exchange" not in rows._jdf.queryExecution().toString()


def test_replayed_files_stay_small(spark, tmp_path, monkeypatch):
    (tmp_path / "data").mkdir()
    spark.range(50_000).withColumn("x", F.rand(1)).coalesce(1).write.parquet(str(tmp_path / "data" / "t.parquet"))
    monkeypatch.setattr(maintenance, "REPLAY_BYTES", 30_000)
    files = maintenance.replay_in_batches(spark, str(tmp_path / "data"), ("t",), str(tmp_path / "replay"))
    replayed = spark.read.parquet(str(tmp_path / "replay" / "t.parquet"))
    assert files > 1 and len(replayed.inputFiles()) == maintenance.BATCHES * files
    assert replayed.distinct().count() == 50_000


def test_compaction_reports_every_table(spark, data_dir):
    report = {r["table_name"]: r for r in maintenance.compact_silver_tables(spark, data_dir).collect()}
    assert {"silver.tb_cb_lpco", "silver.transactions", "silver.accounts", "oracle_esw_tb_cb_lpco_cmnt"} <= set(report)
    for r in report.values():
        assert r["files_after"] == 1 <= r["files_before"] and r["rows"] > 0
    permits_written = read_table(spark, data_dir, "permit_changes").where("after is not null").count()
    assert report["silver.tb_cb_lpco"]["rows"] == permits_written and report["silver.tb_cb_lpco"]["files_before"] >= 4


def test_erased_customers_are_in_no_file(spark, tmp_path):
    """Made-up customers: 1 is deleted, 2 comes back after it, 3 was never deleted."""
    lines = ['{"after":{"id":1,"name":"Secret","email":"s@x"},"op":"c","ts_ms":1000}',
             '{"before":{"id":1},"after":null,"op":"d","ts_ms":2000}',
             '{"after":{"id":2,"name":"Old","email":null},"op":"c","ts_ms":1000}',
             '{"payload":{"before":{"id":2},"after":null,"op":"d","ts_ms":2000}}',
             '{"after":{"id":2,"name":"New","email":null},"op":"c","ts_ms":3000}',
             '{"after":{"id":3,"name":"Secret","email":"s@x"},"op":"c","ts_ms":1000}', '{"op":"d"']
    os.mkdir(tmp_path / "data")
    spark.createDataFrame([("p", x) for x in lines], "path string, line string").coalesce(1).write.parquet(
        str(tmp_path / "data" / "customer_bronze.parquet"))
    lake = customers._written_customers(spark, str(tmp_path / "data"))
    first = lake.read(customers.CUSTOMERS_TABLE).inputFiles()
    deleted = customers.deleted_customers(customers.parsed_lines(spark, str(tmp_path / "data")))
    assert customers.erase_customers(lake, deleted) == 2
    assert sorted((r["id"], r["name"]) for r in lake.read(customers.CUSTOMERS_TABLE).collect()) == [("2", "New"), ("3", "Secret")]
    assert not any(os.path.exists(f.removeprefix("file://")) for f in first)
    assert customers.erase_customers(lake, deleted) == 0
    assert {r["id"]: r["rows"] for r in lake.read("crm.erasures").collect()} == {"1": 1, "2": 1}


def live(row) -> bool:
    return (row["del_yn"] or "").strip().upper() != "Y"


def test_dossiers_match_a_plain_version(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        lines, latest, comments = defaultdict(list), {}, defaultdict(list)
        for r in commodity_current_state(spark, folder).collect():
            if live(r):
                lines[r["lpco_no"], r["lpco_sn"]].append((r["lpco_cmdt_sn"], r["um_tp_cd"], r["apv_unit_val"]))
        for r in messages.decode_comment_frames(spark, folder).where("record is not null").collect():
            c = r["record"]
            key, order = (c["apfm_refno"], c["apfm_refno_sn"], c["cmnt_sn"]), (c["last_mod_dttm"], r["partition"], r["offset"])
            latest[key] = max(latest.get(key, (order, c)), (order, c), key=lambda x: x[0])
        for key, (_, c) in latest.items():
            if live(c):
                comments[key[:2]].append((c["cmnt_sn"], c["cmnt_tp_cd"], c["adstt_cn"]))
        want = [norm((r["lpco_no"], r["lpco_sn"], r["lpco_cd"], r["apfm_refno"], r["apfm_refno_sn"], r["del_yn"],
                      sorted(lines[r["lpco_no"], r["lpco_sn"]]), sorted(comments[r["apfm_refno"], r["apfm_refno_sn"]])))
                for r in permit_current_state(spark, folder).collect() if None not in (r["lpco_no"], r["lpco_sn"])]
        got = [norm(r) for r in permits.permit_dossier(spark, folder).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, want))
