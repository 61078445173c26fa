"""Table sinks: idempotent commits, schema evolution, empty batches, keyed state."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root
from tidewater.sinks.tables import Lakehouse, SchemaEvolutionError


@pytest.fixture()
def lake(spark):
    return Lakehouse(spark, f"{checkpoint_root(spark)}/lake-{uuid.uuid4().hex[:8]}")


def test_replayed_commit_appears_once(spark, lake):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    lake.commit(df, "t_ns.items", "c-1")
    lake.commit(df, "t_ns.items", "c-1")
    lake.commit(df.limit(1), "t_ns.items", "c-2")
    assert lake.read("t_ns.items").count() == 3


def test_evolving_append_adds_and_widens(spark, lake):
    lake.commit(spark.createDataFrame([(1,)], "a int"), "t_ns.evolve", "c-1", evolve=True)
    lake.commit(spark.createDataFrame([(2, "x")], "A bigint, b string"), "t_ns.evolve", "c-2", evolve=True)
    t = lake.read("t_ns.evolve")
    assert [(f.name, f.dataType.simpleString()) for f in t.schema.fields] == [("a", "bigint"), ("b", "string")]
    assert sorted((r["a"], r["b"]) for r in t.collect()) == [(1, None), (2, "x")]


def test_evolving_append_rejects_collisions_and_narrowing(spark, lake):
    lake.commit(spark.createDataFrame([(1,)], "a bigint"), "t_ns.strict", "c-1", evolve=True)
    with pytest.raises(SchemaEvolutionError):
        lake.commit(spark.createDataFrame([("x",)], "a string"), "t_ns.strict", "c-2", evolve=True)
    with pytest.raises(SchemaEvolutionError):
        lake.evolve_for("t_ns.strict", spark.createDataFrame([(1, 2)], "b int, B int").schema)


def test_archive_empty_batch_writes_nothing_but_tables_exist(spark, lake):
    from tidewater.streaming.jobs import archive_batch_handler, archive_rows, ensure_archive_tables

    frames = spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")
    rows = archive_rows(frames)
    ensure_archive_tables(lake, rows)
    counts = []
    archive_batch_handler(lake, counts=counts)(rows, "c-0")
    assert counts == [("c-0", {})]
    assert {"accounts", "banks", "branches", "customers", "transactions"} <= set(lake.tables("archive"))
    assert lake.read("archive.accounts").count() == 0


def test_stream_state_survives_restart_between_batches(spark, data_dir):
    from tidewater.plans.current_state import current_permits
    from tidewater.sources.tables import read_table
    from tidewater.streaming.jobs import current_state_handler, current_state_table
    from tidewater.streaming.runtime import drain, file_stream, run_batches

    run = f"{checkpoint_root(spark)}/restart-{uuid.uuid4().hex[:8]}"
    changes = read_table(spark, data_dir, "permit_changes")
    cut = changes.approxQuantile("kafka_offset", [0.5], 0.0)[0]
    key, fields = ["LPCO_NO", "LPCO_SN"], ["DEL_YN", "LPCO_CD", "LAST_MOD_DTTM"]
    state = current_state_table(changes, f"{run}/state", key, fields)
    handler = current_state_handler(state, key, fields)
    for phase, part in enumerate((changes.where(F.col("kafka_offset") < cut),
                                  changes.where(F.col("kafka_offset") >= cut))):
        part.repartition(3).write.parquet(f"{run}/input/phase={phase}")
        stream = file_stream(spark, f"{run}/input", max_files_per_trigger=1)
        drain(run_batches(stream.drop("phase"), handler, f"{run}/checkpoint"))
    got = {(r["lpco_no"], r["lpco_sn"]): (r["del_yn"], r["change_offset"])
           for r in state.read().where("live").collect()}
    want = {(r["LPCO_NO"], r["LPCO_SN"]): (r["after"]["DEL_YN"], r["change_offset"])
            for r in current_permits(spark, data_dir).collect()}
    assert got == want


def test_silver_job_replays_a_crashed_batch_without_duplicates(spark, data_dir):
    from pyspark.sql import functions as F
    from pyspark.sql.utils import StreamingQueryException

    from tidewater.operators.changes import to_silver
    from tidewater.plans.silver import permit_routes
    from tidewater.sources.tables import read_table
    from tidewater.streaming.jobs import route_envelopes, silver_batch_handler
    from tidewater.streaming.runtime import file_stream, run_batches

    run = f"{checkpoint_root(spark)}/silver-crash-{uuid.uuid4().hex[:8]}"
    changes = read_table(spark, data_dir, "permit_changes")
    changes.withColumn("_t", F.unix_micros("kafka_timestamp")).repartitionByRange(3, "_t").drop("_t") \
        .write.parquet(f"{run}/input")
    lake = Lakehouse(spark, f"{run}/lakehouse")
    routes = permit_routes(("raw-TB_CB_LPCO",))
    handler = silver_batch_handler(lake, f"{run}/topics", routes)
    seen = []

    def crash_after_first_write(batch, cid):
        handler(batch, cid)
        seen.append(cid)
        if len(seen) == 1:
            raise RuntimeError("made-up crash after the write, before the batch is recorded")

    def run_once(fn):
        stream = route_envelopes({"raw-TB_CB_LPCO": file_stream(spark, f"{run}/input", 1)}, routes)
        q = run_batches(stream, fn, f"{run}/checkpoint")
        try:
            q.awaitTermination()
        except StreamingQueryException:
            pass
        return q

    assert run_once(crash_after_first_write).exception() is not None
    assert run_once(handler).exception() is None
    assert lake.read("silver.tb_cb_lpco").count() == to_silver(changes, "silver.tb_cb_lpco").count()


def test_a_table_made_by_others_survives(spark, tmp_path):
    spark.sql(f"CREATE DATABASE other_owner LOCATION '{tmp_path}/other'")
    spark.range(3).write.mode("overwrite").saveAsTable("other_owner.kept")
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    with pytest.raises(ValueError, match="left as it is"):
        lake.commit(spark.range(1), "other_owner.kept", "batch-0")
    assert spark.table("other_owner.kept").count() == 3


def test_a_new_column_is_never_dropped_in_silence(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    lake.commit(spark.range(1), "growing.t", "batch-0")
    wider = spark.range(1, 2).withColumn("more", F.lit("x"))
    with pytest.raises(SchemaEvolutionError, match="more"):
        lake.commit(wider, "growing.t", "batch-1")
    lake.commit(wider, "growing.t", "batch-1", evolve=True)
    assert {tuple(r) for r in lake.read("growing.t").select("id", "more").collect()} == {(0, None), (1, "x")}


def test_schema_discovery_has_no_depth_limit_and_counts_lines_once(spark, tmp_path):
    from tidewater.plans.customers import bronze_json_schema_discovery

    deep = '{"a":' * 70 + "1" + "}" * 70
    lines = [deep, '{"a.b":1,"a":{"b":"x"}}', '{"a":1} xyz']
    spark.createDataFrame([("p", x) for x in lines], "path string, line string").write.parquet(
        str(tmp_path / "customer_bronze.parquet"))
    got = {r.path: (r.types, r.lines) for r in bronze_json_schema_discovery(spark, str(tmp_path)).collect()}
    assert max(path.count("a") for path in got) == 70
    assert got["a.b"] == (["number", "string"], 1) and got["<invalid>"] == ([], 1)
