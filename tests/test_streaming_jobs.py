"""Streaming jobs on empty input, on streams of the caller's own, and in a second session."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.plans import feeds, permits, silver
from tidewater.sinks.tables import Lakehouse
from tidewater.sources.tables import read_table
from tidewater.streaming.jobs import start_silver_job
from tidewater.streaming.runtime import drain, file_stream


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    """All tables with their columns and no rows."""
    folder = tmp_path_factory.mktemp("empty")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        pq.write_table(pq.read_schema(path).empty_table(), folder / os.path.basename(path))
    return str(folder)


@pytest.mark.parametrize("job", [
    
    silver.bronze_to_silver_permits, feeds.unify_agency_feeds, feeds.decode_quarantine])
def test_empty_tables_give_no_rows(spark, data_dir, empty_dir, job):
    got = job(spark, empty_dir)
    assert got.collect() == []
    assert got.columns == job(spark, data_dir).columns


def test_silver_job_takes_a_stream_of_wrapped_envelopes(spark, data_dir, tmp_path):
    changes = read_table(spark, data_dir, "permit_changes")
    wrapped = changes.select("topic", "kafka_partition", "kafka_offset", "msg_key",
                             F.struct("before", "after", "op").alias("payload"))
    wrapped.write.parquet(str(tmp_path / "wrapped"))
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    stream = file_stream(spark, str(tmp_path / "wrapped"))
    drain(start_silver_job({"raw-TB_CB_LPCO": stream}, silver.permit_routes(("raw-TB_CB_LPCO",)), lake,
                           str(tmp_path / "topics"), str(tmp_path / "checkpoint")))
    assert lake.read("silver.tb_cb_lpco").count() == changes.where("after IS NOT NULL").count()


def test_times_are_utc_in_every_session(spark, data_dir):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    want = {tuple(r) for r in permits.micro_timestamps(spark, data_dir).collect()}
    assert {tuple(r) for r in permits.micro_timestamps(other, data_dir).collect()} == want
