"""Rankings of whole tables and keyed merges, on rows made up for these tests."""

from pyspark.sql import functions as F

from tidewater.operators.scans import rank_all
from tidewater.plans.current_state import merge_changes
from tidewater.streaming.runtime import file_stream


def test_rank_all_places_every_row(spark):
    rows = [(i, None if i % 50 == 0 else i * 7 % 40) for i in range(1000)]
    table = spark.createDataFrame(rows, "id int, v int").repartition(5)
    got = rank_all(spark, table, [F.col("v").desc(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.v) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == list(range(1, 1001))
    assert rank_all(spark, table.limit(0), [F.col("id").asc()]).isEmpty()


def test_changes_are_merged_batch_by_batch(spark, tmp_path):
    schema = "kafka_offset long, before struct<K: int, v: string>, after struct<K: int, v: string>"
    batches = [[(1, None, (1, "a")), (2, None, (2, "b")), (3, None, (3, "c"))],
               [(5, (1, "a"), None), (4, (2, "b"), (2, "B"))],
               [(6, (3, "c"), None), (7, None, (3, "again")), (2, None, (2, "b"))]]

    def merged(count):
        for rows in batches[:count]:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = file_stream(spark, str(tmp_path / "log"), max_files_per_trigger=1)
        state = merge_changes(stream, str(tmp_path / "run"), ["K"])
        return sorted(tuple(r) for r in state.read().where("live").select("k", "v", "change_offset").collect())

    assert merged(1) == [(1, "a", 1), (2, "b", 2), (3, "c", 3)]
    assert merged(3) == [(2, "B", 4), (3, "again", 7)]
