"""Message-level jobs: readable dumps, framing probes, key decoding, re-encoding, schema diffs.

Frames stay binary in Spark; only the Avro body decode runs in Python
(``mapInArrow``), once per message, after filters and deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.feeds import FEED_ID_BYTES, dedupe_frames
from tidewater.operators.frames import (IMAGES, decode_frames, encode_frames, key_kind, latest_topic_schema,
                                        probe_frames, quarantine_columns, render_changes, text_or_bytes_key,
                                        topic_schemas)
from tidewater.session import new_run_dir
from tidewater.sinks.tables import Lakehouse
from tidewater.sources.tables import (CHANGE_SCHEMAS, DOCUMENT_FRAMES, DOCUMENT_TOPIC, REGISTRY_SCHEMAS,
                                      load_registry, read_frames, read_table)

CHANGE_TOPIC_ID_BYTES = 4
COMMENT_TOPIC = "silver.oracle_esw.TB_CB_LPCO_CMNT"


# ---------------------------------------------------------------- topic_dump

DUMP_TOPIC = "ecc.trade.permits"


def topic_dump(spark: SparkSession, data_dir: str, topic: str = DUMP_TOPIC) -> DataFrame:
    """One readable JSON line per message of ``topic``, written to a text folder and read back.

    The value is decoded by probing header lengths with the topic's latest
    registered schema; timestamps render as integer milliseconds. A value
    that does not decode keeps an error text and its bytes in base64.
    """
    registry = load_registry(spark, data_dir)
    frames = read_frames(spark, data_dir).where(F.col("topic") == topic)
    probed = probe_frames(frames, {topic: latest_topic_schema(registry, topic)})
    return _json_lines(probed.select(
        *_message_columns(), text_or_bytes_key("key").alias("key"), F.col("value_json").alias("value"),
        *quarantine_columns()), "topic-dump")


def _message_columns() -> list[Column]:
    return [*map(F.col, ("topic", "partition", "offset")), F.unix_millis("timestamp").alias("timestamp_ms")]


def _json_lines(dump: DataFrame, label: str) -> DataFrame:
    """Write ``dump`` to a text folder, one JSON line a row, and read it back."""
    out = new_run_dir(dump.sparkSession, label)
    dump.select(F.to_json(F.struct(*dump.columns), {"ignoreNullFields": "false"}).alias("value")).write.text(out)
    return dump.sparkSession.read.schema(dump.schema).json(out)


# ---------------------------------------------------------------- change_topic_dump

def change_topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the document topic with its row images and whole envelope as JSON text.

    Each value is read with the schema version that wrote it, so a message has
    the fields of its time. One JSON line per message goes to a text folder.
    """
    schemas = load_registry(spark, data_dir, CHANGE_SCHEMAS)
    frames = read_table(spark, data_dir, DOCUMENT_FRAMES)
    layouts = {DOCUMENT_TOPIC: topic_schemas(schemas, DOCUMENT_TOPIC)}
    rendered = render_changes(frames, layouts, CHANGE_TOPIC_ID_BYTES)
    return _json_lines(rendered.select(*_message_columns(), key_kind("key")[1].alias("key"), *IMAGES,
                                       *quarantine_columns()), "change-topic-dump")


# ---------------------------------------------------------------- comment topic

def decode_comment_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment-topic frames decoded with the schema version their 4-byte id names."""
    registry = load_registry(spark, data_dir)
    frames = read_frames(spark, data_dir).where(F.col("topic") == COMMENT_TOPIC)
    return decode_frames(frames, {COMMENT_TOPIC: topic_schemas(registry, COMMENT_TOPIC)}, CHANGE_TOPIC_ID_BYTES)


def decode_comment_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the comment topic, carrying the columns of both schema versions."""
    dec = decode_comment_frames(spark, data_dir).where(F.col("record").isNotNull())
    return dec.select(F.col("schema_id").cast("int").alias("schema_id"), "record.*")


def evolving_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append comment rows of schema version 1, then version 2, to one evolving table.

    The second append adds the new column at the end; version-1 rows read it
    as null. Returns the table's final contents.
    """
    dec = decode_comment_frames(spark, data_dir).where(F.col("record").isNotNull()).persist()
    try:
        registry = [r for r in load_registry(spark, data_dir) if r["artifact_id"] == f"{COMMENT_TOPIC}-value"]
        lake = Lakehouse(spark, new_run_dir(spark, "evolving-append") + "/lakehouse")
        table = "silver.tb_cb_lpco_cmnt"
        from tidewater.functions import avro

        for r in sorted(registry, key=lambda r: r["version"]):
            fields = avro.record_fields(avro.parse_schema(r["schema_json"]))
            batch = dec.where(F.col("schema_id") == r["schema_id"]).select(
                *[F.col("record")[f].alias(f) for f in fields])
            lake.commit(batch, table, f"version-{r['version']:04d}", evolve=True)
        return lake.read(table)
    finally:
        dec.unpersist()


# ---------------------------------------------------------------- framing probe

def decode_unknown_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header length that makes each distinct message decode under its topic's latest schema."""
    registry = load_registry(spark, data_dir)
    topics = sorted({r["artifact_id"][:-len("-value")] for r in registry if r["artifact_id"].endswith("-value")})
    schemas = {t: latest_topic_schema(registry, t) for t in topics}
    frames = dedupe_frames(read_frames(spark, data_dir).where(
        F.col("topic").isin(*topics) & F.col("value").isNotNull()))
    return probe_frames(frames, schemas, with_json=False).select("topic", "partition", "offset", "header_len")


# ---------------------------------------------------------------- keys

def decode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message's key as readable text with its kind (null, json, text, bytes)."""
    frames = dedupe_frames(read_frames(spark, data_dir).select("topic", "partition", "offset", "key"))
    kind, text = key_kind("key")
    return frames.select("topic", "partition", "offset", kind.alias("key_kind"), text.alias("key_text"))


# ---------------------------------------------------------------- encode

ENCODE_TOPIC = "mor.tax.payments"


def encode_topic(spark: SparkSession, data_dir: str, topic: str = ENCODE_TOPIC) -> DataFrame:
    """Decoded tax-payment rows encoded back into frames; each equals the original value bytes."""
    registry = load_registry(spark, data_dir)
    versions = topic_schemas(registry, topic)
    frames = read_frames(spark, data_dir).where(F.col("topic") == topic)
    dec = decode_frames(frames, {topic: versions}, FEED_ID_BYTES).where(F.col("record").isNotNull())
    parts = []
    for sid, js in sorted(versions.items()):
        rows = dec.where(F.col("schema_id") == sid).select("topic", "partition", "offset", "record")
        parts.append(encode_frames(rows, "record", js, sid, FEED_ID_BYTES).drop("record"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- schema diff

SCHEMA_VERSION_DIFF_SQL = f"""
WITH f AS (SELECT artifact_id, version,
                  list_transform(CAST(json_extract(schema_json, '$.fields') AS JSON[]),
                                 lambda x: json_extract_string(x, '$.name')) AS names
           FROM {REGISTRY_SCHEMAS}),
     p AS (SELECT *, lag(version) OVER (PARTITION BY artifact_id ORDER BY version) AS prev_version,
                  lag(names) OVER (PARTITION BY artifact_id ORDER BY version) AS prev_names FROM f)
SELECT artifact_id, prev_version AS from_version, version AS to_version,
       list_sort(list_filter(names, lambda n: NOT list_contains(prev_names, n))) AS added,
       list_sort(list_filter(prev_names, lambda n: NOT list_contains(names, n))) AS removed
FROM p WHERE prev_version IS NOT NULL
"""


def schema_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields each new schema version adds or removes against the greatest earlier version."""
    reg = read_table(spark, data_dir, REGISTRY_SCHEMAS)
    names = F.transform(F.from_json("schema_json", "struct<fields: array<struct<name: string>>>")["fields"],
                        lambda f: f["name"])
    f = reg.select("artifact_id", "version", names.alias("names"))
    w = Window.partitionBy("artifact_id").orderBy("version")
    p = f.select("*", F.lag("version").over(w).alias("from_version"), F.lag("names").over(w).alias("prev"))
    return p.where(F.col("from_version").isNotNull()).select(
        "artifact_id", "from_version", F.col("version").alias("to_version"),
        F.array_sort(F.array_except("names", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "names")).alias("removed"))
