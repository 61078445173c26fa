"""All jobs on one stream, and the curated archive."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions.decimals import bytes_to_text
from tidewater.operators.feeds import FEED_TOPICS
from tidewater.plans import messages, silver, stack
from tidewater.session import new_run_dir
from tidewater.sinks.tables import Lakehouse
from tidewater.sources.tables import load_registry, read_frames, read_table
from tidewater.streaming import jobs


def test_every_message_is_accounted_for(spark, data_dir):
    run_dir = new_run_dir(spark, "stack-test")
    report = stack.ingest_all_topics(spark, data_dir, run_dir)
    counts = {(r["job"], r["topic"]): r for r in report.collect()}
    for r in counts.values():
        assert r["messages"] == r["written"] + r["null_values"] + r["undecodable"] + r["no_image"]
    sent = {r["topic"]: r["count"] for r in read_frames(spark, data_dir).groupBy("topic").count().collect()}
    archived = {t for t in sent if t.startswith("silver.")}
    document, published = "raw-TB_CB_LPCO_ATTCH_DOC", "silver.oracle_esw.TB_CB_LPCO_ATTCH_DOC"
    assert set(counts) == {("unify", t) for t in FEED_TOPICS} | {("archive", t) for t in archived | {published}} | {("silver", document)}
    assert all(counts[job, t]["messages"] == sent[t] for job, t in counts if t in sent)
    assert counts["silver", document]["messages"] == read_table(spark, data_dir, "document_frames").count()
    assert counts["silver", document]["written"] == silver.bronze_frames_to_silver(spark, data_dir).count()
    assert counts["archive", published]["written"] == counts["silver", document]["written"]
    again = stack.ingest_all_topics(spark, data_dir, run_dir)
    assert {(r["job"], r["topic"]): r for r in again.collect()} == counts


def plain(value):
    """A published value as the curated JSON shows it."""
    if isinstance(value, Decimal):
        return str(value)
    return bytes_to_text(value["value"], value["scale"]) if isinstance(value, tuple) else value


def test_curated_rows_are_the_published_changes(spark, data_dir):
    curated = stack.curate_silver_archive(spark, data_dir).persist()
    rows = {}
    for r in curated.collect():
        rows.setdefault(r["table_name"], []).append(json.dumps(json.loads(r["row_json"]), sort_keys=True))
    for table, topic in silver.TABLE_TOPICS.items():
        name = "silver." + topic.rsplit(".", 1)[-1].removeprefix("raw-").lower()
        changes = read_table(spark, data_dir, table).where("after is not null").select("after").collect()
        want = [json.dumps({k.lower(): plain(v) for k, v in zip(r[0].__fields__, r[0])}, sort_keys=True) for r in changes]
        assert sorted(rows.pop(name)) == sorted(want)
        assert spark.table("curated." + name.rpartition(".")[2]).count() == len(want)
    comments = messages.decode_comment_topic(spark, data_dir)
    assert {t: len(r) for t, r in rows.items()} == {
        r[0]: r[1] for r in comments.groupBy("__iceberg_table").agg(F.count("*")).collect()}
    assert spark.table("quarantine.silver_messages").where("decode_error is null").isEmpty()


def test_a_large_archive_file_is_decoded_in_several_tasks(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "CURATED_ROWS_PER_TASK", 20)
    topic = "silver.oracle_esw.TB_CB_LPCO_CMNT"
    rows = jobs.archive_rows(read_frames(spark, data_dir)).where(F.col("kafka_topic") == topic)
    batch = rows.crossJoin(spark.range(100)).drop("id").limit(100).coalesce(1)
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    jobs.curate_batch_handler(lake, lambda: load_registry(spark, data_dir))(batch, "job-00000000")
    assert len(lake.read(jobs.CURATED_MESSAGES).inputFiles()) == 5
