"""The streaming jobs: bronze to silver, feed unification, raw archive, state merges.

Each job is a streaming DataFrame plus a ``foreachBatch`` handler. Batch
transforms are the same functions the batch reports use; the handlers write
through idempotent commits, so a batch retried after a failure replaces its
own output and a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.routing import anchored, route_archive_table
from tidewater.operators.changes import SILVER_TABLE_COLUMN, extract_after, to_silver
from tidewater.operators.feeds import FEED_TOPICS, UNIFIED_TOPIC, canonical_events, decode_feeds
from tidewater.operators.frames import (decode_frames, drop_tombstones, encode_frames, frame_schema_id,
                                        latest_topic_version, record_type, topic_schemas)
from tidewater.sinks.state import KeyedStateTable
from tidewater.sinks.tables import Lakehouse, SchemaEvolutionError
from tidewater.sinks.topics import publish
from tidewater.streaming.runtime import run_batches

LOG = logging.getLogger(__name__)


def _row_json(df: DataFrame, cols: list[str]):
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- bronze to silver

@dataclass(frozen=True)
class Route:
    """One configured bronze-to-silver route."""
    input_topic: str
    silver_topic: str
    table_id: str


def route_for(input_topic: str, prefix: str = "silver.", strip: str | None = None,
              style: str = "full", namespace: str = "silver") -> Route:
    """Plan-time form of the routing column functions, for one configured topic.

    Style ``last-segment`` uses the text after the last dot for both the
    silver topic and the table; any other style strips ``strip`` for the
    topic and, for the table, also one leading ``raw-``.
    """
    def strip_prefix(name, p):
        return name[len(p):] if p and name.startswith(p) else name

    if style.lower() == "last-segment":
        seg = input_topic if "." not in input_topic or input_topic.endswith(".") \
            else input_topic.rsplit(".", 1)[1]
        silver_topic, table = prefix + seg, seg
    else:
        silver_topic = prefix + strip_prefix(input_topic, strip)
        table = strip_prefix(strip_prefix(input_topic, strip), "raw-")
    ns = namespace if namespace and namespace.strip() else "silver"
    return Route(input_topic, silver_topic, f"{ns}.{table.lower()}")


def image_column(route: Route) -> str:
    return "after__" + route.table_id.replace(".", "_")


def route_envelopes(streams: dict[str, DataFrame], routes: list[Route]) -> DataFrame:
    """Union change streams of different row types into one stream.

    Each route's ``after`` image gets its own column, so one stream carries
    every route and the batch handler applies each route's own schema.
    Topics that are not configured routes are dropped (a filter the scan
    receives). Envelopes may be wrapped in ``payload``.
    """
    by_topic = {r.input_topic: r for r in routes}
    parts = []
    for topic, df in streams.items():
        r = by_topic.get(topic)
        if r is None:
            continue
        parts.append(df.where(F.col("topic") == topic).select(
            "topic", "kafka_partition", "kafka_offset", "msg_key", extract_after(df).alias(image_column(r))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


CHANGE_TOPIC_ID_BYTES = 4


def publish_rows(rows: DataFrame, topics_root: str, topic: str, registry: list[dict], commit_id: str) -> None:
    """Publish silver ``rows`` under their ``msg_key`` as framed Avro, or as JSON while the topic has no schema.

    The newest registered schema of the topic is used. It lists the columns
    that it takes; one that it lacks is an error, not a lost value.
    """
    columns = [c for c in rows.columns if c != "msg_key"]
    latest = latest_topic_version(registry, topic)
    if latest is None:
        publish(rows, topics_root, topic, F.col("msg_key"), _row_json(rows, columns), commit_id)
        return
    unknown = set(columns) - set(record_type([latest["schema_json"]]).fieldNames())
    if unknown:
        raise SchemaEvolutionError(f"the schema of {topic} has no field {', '.join(sorted(unknown))}")
    framed = encode_frames(rows.select("msg_key", F.struct(*columns).alias("row")), "row", latest["schema_json"],
                           latest["schema_id"], CHANGE_TOPIC_ID_BYTES)
    publish(framed, topics_root, topic, F.col("msg_key"), F.col("value"), commit_id)


def silver_batch_handler(lakehouse: Lakehouse, topics_root: str, routes: list[Route], registry: list[dict] = ()):
    """Per batch and route: drop deletes, project silver rows, commit the table and the topic."""
    def handle(batch: DataFrame, cid: str) -> None:
        batch.persist()
        try:
            for r in routes:
                col = image_column(r)
                if col not in batch.columns:
                    continue
                part = batch.where(F.col("topic") == r.input_topic).select("msg_key", F.col(col).alias("after"))
                rows = to_silver(part, r.table_id, keep=["msg_key"])
                silver_cols = [c for c in rows.columns if c != "msg_key"]
                lakehouse.commit(rows.select(*silver_cols), r.table_id, cid, evolve=True)
                publish_rows(rows, topics_root, r.silver_topic, registry, cid)
        finally:
            batch.unpersist()
    return handle


def start_silver_job(streams: dict[str, DataFrame], routes: list[Route], lakehouse: Lakehouse, topics_root: str,
                     checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                     registry: list[dict] = ()) -> StreamingQuery:
    """Start the bronze-to-silver job on change streams by topic, from files or a broker.

    The silver table of every route with a stream exists before the first
    batch, so readers find it even while there are no changes. ``registry``
    has the Avro schemas of the silver topics; others carry JSON.
    """
    envelopes = route_envelopes(streams, routes)
    for r in routes:
        if image_column(r) in envelopes.columns:
            image = envelopes.select(F.col(image_column(r)).alias("after"))
            lakehouse.ensure_table(r.table_id, to_silver(image, r.table_id).schema)
    return run_batches(envelopes, silver_batch_handler(lakehouse, topics_root, routes, registry), checkpoint,
                       available_now, processing_time)


# What became of every message, per batch, job and topic.
COUNTS_TABLE = "operations.job_counts"
OUTCOMES = ("written", "null_values", "undecodable", "no_image")


def log_counts(lakehouse: Lakehouse, job: str, messages: DataFrame, commit_id: str, image: str | None = None) -> None:
    """Log how many ``messages`` of each topic a job wrote, and why it did not write the others.

    ``decode_error`` marks messages that do not decode, if there is such a
    column; a decoded message needs a non-null ``image``, if one is named. A
    retried batch replaces its own counts.
    """
    outcome = F.when(F.col("value").isNull(), "null_values")
    if "decode_error" in messages.columns:
        outcome = outcome.when(F.col("decode_error").isNotNull(), "undecodable")
    if image:
        outcome = outcome.when(F.col(image).isNull(), "no_image")
    counts = messages.select("topic", outcome.otherwise("written").alias("outcome")).groupBy("topic").agg(
        F.count("*").alias("messages"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    lakehouse.commit(counts.select(F.lit(job).alias("job"), "*", F.current_timestamp().alias("logged_at")), COUNTS_TABLE,
                     f"{job}.{commit_id}")


def framed_batch_handler(lakehouse: Lakehouse, topics_root: str, route: Route, load_registry: Callable[[], list[dict]],
                         counted_as: str | None = None):
    """Per batch of raw frames: decode each with its own schema, grow the silver table, commit and publish.

    Only the schema versions that the batch names decide its columns, so a
    table gains or widens a column with the first change that has it. Values
    that do not decode give no row. The registry is read for every batch, since
    new versions are registered while the job runs. ``counted_as`` names the
    job in the log of counts.
    """
    def handle(batch: DataFrame, cid: str) -> None:
        registry = load_registry()
        versions = topic_schemas(registry, route.input_topic)
        ids = batch.select(frame_schema_id().alias("id")).where(F.col("id").isin(*versions)).distinct()
        named = {r["id"]: versions[r["id"]] for r in ids.collect()}
        decoded = decode_frames(batch, {route.input_topic: named}, CHANGE_TOPIC_ID_BYTES, payload=True)
        after = F.col("record.after") if named else F.lit(None)
        decoded = decoded.select("topic", "value", "decode_error", F.col("key").alias("msg_key"), after.alias("after")).persist()
        try:
            if counted_as:
                log_counts(lakehouse, counted_as, decoded, cid, image="after")
            if named:
                rows = to_silver(decoded, route.table_id, keep=["msg_key"])
                lakehouse.commit(rows.drop("msg_key"), route.table_id, cid, evolve=True)
                publish_rows(rows, topics_root, route.silver_topic, registry, cid)
        finally:
            decoded.unpersist()
    return handle


def start_framed_silver_job(frames: DataFrame, route: Route, lakehouse: Lakehouse, topics_root: str, checkpoint: str,
                            load_registry: Callable[[], list[dict]], available_now: bool = True,
                            processing_time: str | None = None, counted_as: str | None = None) -> StreamingQuery:
    """Start the bronze-to-silver job on a stream of raw messages, from files or a broker; other topics are ignored.

    The silver table exists before the first batch, with the columns of the
    oldest schema version.
    """
    versions = topic_schemas(load_registry(), route.input_topic)
    if versions:
        record = record_type([versions[min(versions)]], payload=True)
        lakehouse.ensure_table(route.table_id, to_silver(lakehouse.spark.createDataFrame([], record), route.table_id).schema)
    return run_batches(frames.where(F.col("topic") == route.input_topic),
                       framed_batch_handler(lakehouse, topics_root, route, load_registry, counted_as), checkpoint,
                       available_now, processing_time)


# ---------------------------------------------------------------- feed unification

def unify_batch_handler(registry: list[dict], topics_root: str, lakehouse: Lakehouse,
                        quarantine_table: str = "quarantine.feed_messages", counted_as: str | None = None):
    """Decode feed frames once per batch; events to the unified topic, bad frames to quarantine."""
    def handle(batch: DataFrame, cid: str) -> None:
        decoded = decode_feeds(batch, registry).persist()
        try:
            if counted_as:
                log_counts(lakehouse, counted_as, decoded, cid)
            events = canonical_events(decoded)
            publish(events, topics_root, UNIFIED_TOPIC, F.col("msg_key"),
                    _row_json(events, ["sourceSystem", "eventType", "eventTime", "key", "payload"]), cid)
            bad = decoded.where(F.col("value").isNotNull() & F.col("decode_error").isNotNull()).select(
                "topic", "partition", "offset", "timestamp", "key", "value", "decode_error")
            lakehouse.commit(bad, quarantine_table, cid)
        finally:
            decoded.unpersist()
    return handle


def start_unify_job(frames: DataFrame, registry: list[dict], lakehouse: Lakehouse, topics_root: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None,
                    counted_as: str | None = None) -> StreamingQuery:
    """Start the feed unifier on a stream of raw messages; topics other than the feeds are ignored."""
    return run_batches(frames.where(F.col("topic").isin(*FEED_TOPICS)),
                       unify_batch_handler(registry, topics_root, lakehouse, counted_as=counted_as), checkpoint, available_now,
                       processing_time)


# ---------------------------------------------------------------- raw archive

# Topics the archive takes, matched against the whole name.
ARCHIVE_TOPIC_PATTERN = r"silver\.(accounts|banks|branches|customers|transactions|oracle_esw\..*)"
# Archive tables that exist even before their topic carries a message.
ARCHIVE_EXPECTED_TOPICS = ("silver.accounts", "silver.banks", "silver.branches", "silver.customers",
                           "silver.transactions")
ARCHIVE_NAMESPACE = "archive"


def archive_rows(frames: DataFrame, pattern: str = ARCHIVE_TOPIC_PATTERN, ingested_at=None) -> DataFrame:
    """Archive projection of matching, non-tombstone messages, with the target table name."""
    stamp = F.current_timestamp() if ingested_at is None else ingested_at
    return drop_tombstones(frames.where(F.col("topic").rlike(anchored(pattern)))).select(
        route_archive_table("topic").alias("table_name"),
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").alias("kafka_key"), F.col("value").alias("payload"), stamp.alias("ingested_at"))


ARCHIVE_COLUMNS = ("kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "ingested_at",
                   "kafka_key", "payload")


def ensure_archive_tables(lakehouse: Lakehouse, sample: DataFrame,
                          topics=ARCHIVE_EXPECTED_TOPICS, namespace: str = ARCHIVE_NAMESPACE) -> None:
    """Create the archive namespace and the expected tables, even while empty."""
    schema = sample.select(*ARCHIVE_COLUMNS).schema
    names = lakehouse.spark.createDataFrame([(t,) for t in topics], "topic string")
    for row in names.select(route_archive_table("topic")).collect():
        lakehouse.ensure_table(f"{namespace}.{row[0]}", schema)


def archive_batch_handler(lakehouse: Lakehouse, namespace: str = ARCHIVE_NAMESPACE, counts: list | None = None):
    """Fan a batch out to one archive table per topic.

    Counts rows per table (one small aggregate, collected as at most one row
    per topic), skips an empty batch, then appends each table's rows through
    an idempotent commit. The batch is persisted once and read per table.
    """
    def handle(batch: DataFrame, cid: str) -> None:
        batch.persist()
        try:
            per_table = batch.groupBy("table_name").count().collect()
            for r in per_table:
                LOG.info("batch %s: %d rows to %s.%s", cid, r["count"], namespace, r["table_name"])
            if counts is not None:
                counts.append((cid, {r["table_name"]: r["count"] for r in per_table}))
            for r in per_table:
                rows = batch.where(F.col("table_name") == r["table_name"]).select(*ARCHIVE_COLUMNS)
                lakehouse.commit(rows, f"{namespace}.{r['table_name']}", cid)
        finally:
            batch.unpersist()
    return handle


def start_archive_job(frames: DataFrame, lakehouse: Lakehouse, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, counted_as: str = "archive") -> StreamingQuery:
    """Start the archive on a stream of raw messages, and log its counts; other topics are ignored."""
    store = archive_batch_handler(lakehouse)

    def handle(batch: DataFrame, cid: str) -> None:
        batch.persist()
        try:
            log_counts(lakehouse, counted_as, batch, cid)
            store(archive_rows(batch), cid)
        finally:
            batch.unpersist()

    matching = frames.where(F.col("topic").rlike(anchored(ARCHIVE_TOPIC_PATTERN)))
    return run_batches(matching, handle, checkpoint, available_now, processing_time)


# Decoded archive messages, each also a row of the typed table that it names, and those that do not decode.
CURATED_NAMESPACE, CURATED_MESSAGES, CURATED_QUARANTINE = "curated", "curated.messages", "quarantine.silver_messages"


# Decoded messages take many times the room of their archive files, so tasks are given rows, not bytes.
CURATED_ROWS_PER_TASK = 50_000


def curate_batch_handler(lakehouse: Lakehouse, load_registry: Callable[[], list[dict]]):
    """Per batch of archived messages: decode each topic's payloads into typed tables, and quarantine the rest.

    A message names its table in ``__iceberg_table``; its typed row goes to the
    table of that name in the namespace ``curated``.
    """
    def handle(batch: DataFrame, cid: str) -> None:
        registry = load_registry()
        for topic, rows in batch.groupBy("kafka_topic").count().collect():
            frames = batch.where(F.col("kafka_topic") == topic).select(
                F.col("kafka_topic").alias("topic"), F.col("kafka_key").alias("key"), F.col("payload").alias("value"))
            if rows > CURATED_ROWS_PER_TASK:
                frames = frames.repartition(-(-rows // CURATED_ROWS_PER_TASK))
            versions = topic_schemas(registry, topic)
            decoded = decode_frames(frames, {topic: versions}, CHANGE_TOPIC_ID_BYTES, json_without=SILVER_TABLE_COLUMN).persist()
            try:
                commit = f"{topic}.{cid}"
                lakehouse.commit(decoded.where("decode_error is not null").select(*frames.columns, "decode_error"),
                                 CURATED_QUARANTINE, commit)
                if not versions:
                    continue
                good = decoded.where("decode_error is null").withColumn("table_name", F.col("record")[SILVER_TABLE_COLUMN])
                lakehouse.commit(good.select(F.col("topic").alias("kafka_topic"), F.col("key").alias("kafka_key"), "table_name",
                                             F.col("record_json").alias("row_json")), CURATED_MESSAGES, commit)
                for name in [r[0] for r in good.select("table_name").distinct().collect()]:
                    rows = good.where(F.col("table_name") == name).select("record.*").drop(SILVER_TABLE_COLUMN)
                    lakehouse.commit(rows, f"{CURATED_NAMESPACE}.{name.rpartition('.')[2]}", commit, evolve=True)
            finally:
                decoded.unpersist()
    return handle


def read_archive(lakehouse: Lakehouse, namespace: str = ARCHIVE_NAMESPACE) -> DataFrame:
    """All archive tables as one frame with a ``table_name`` column."""
    parts = [lakehouse.read(f"{namespace}.{t}").withColumn("table_name", F.lit(t))
             for t in sorted(lakehouse.tables(namespace))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- state merges

def current_state_rows(changes: DataFrame, key_fields: list[str], payload_fields: list[str]) -> DataFrame:
    """What a current-state table stores of each change: key, ``change_offset``, ``live`` and the payload."""
    img = F.when(F.col("after").isNotNull(), F.col("after")).otherwise(F.col("before"))
    return changes.select(*[img[k].alias(k.lower()) for k in key_fields],
                          F.col("kafka_offset").alias("change_offset"),
                          F.col("after").isNotNull().alias("live"),
                          *[F.col("after")[f].alias(f.lower()) for f in payload_fields])


def current_state_table(changes: DataFrame, path: str, key_fields: list[str],
                        payload_fields: list[str]) -> KeyedStateTable:
    """The table at ``path`` that :func:`current_state_handler` keeps for a change stream."""
    schema = current_state_rows(changes, key_fields, payload_fields).schema
    return KeyedStateTable(changes.sparkSession, path, schema, [k.lower() for k in key_fields], "change_offset")


def current_state_handler(state: KeyedStateTable, key_fields: list[str], payload_fields: list[str]):
    """Merge each batch of changes into a keyed current-state table.

    The batch's latest change per key is folded into the stored state; a
    change older than the stored one for its key loses. Deletes are kept as
    tombstones with their offset.
    """
    def handle(batch: DataFrame, cid: str) -> None:
        state.merge(current_state_rows(batch, key_fields, payload_fields), cid)
    return handle


def upsert_table(rows: DataFrame, path: str, key_cols: list[str]) -> KeyedStateTable:
    """The table at ``path`` that :func:`upsert_handler` keeps for a stream of ``rows``."""
    return KeyedStateTable(rows.sparkSession, path, rows.withColumn("_commit", F.lit("")).schema, key_cols, "_commit")


def upsert_handler(state: KeyedStateTable):
    """Store each batch's rows as the latest value of their key (for update-mode aggregates)."""
    def handle(batch: DataFrame, cid: str) -> None:
        state.merge(batch.withColumn("_commit", F.lit(cid)), cid)
    return handle

