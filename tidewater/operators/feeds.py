"""The five agency feeds and their canonical event form.

Each feed is one topic with a fixed record schema. A normaliser maps a
decoded feed row one-to-one onto the canonical event
``(sourceSystem, eventType, eventTime, key, payload)``, where ``payload`` is
compact JSON of chosen fields in a fixed order. The feeds are then unioned;
no key changes, so nothing shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.frames import decode_frames, topic_schemas

UNIFIED_TOPIC = "gov.aggregates.enriched"
FEED_ID_BYTES = 8


@dataclass(frozen=True)
class Feed:
    topic: str
    source_system: str
    event_type: str
    time_field: str
    key_field: str
    # (payload member, record field) in payload order
    payload: tuple[tuple[str, str], ...]


# Feed topics with their canonical mapping: system, event type, event-time
# field, business-key field and payload members (renamed where the payload
# name differs from the record field).
FEEDS = (
    Feed("mor.tax.payments", "MoR", "tax_payment", "paidAt", "paymentId",
         (("tin", "tin"), ("amount", "amount"), ("currency", "currency"))),
    Feed("ecc.trade.permits", "ECC", "trade_permit", "issuedAt", "permitId",
         (("company", "companyName"), ("commodity", "commodity"), ("valueUsd", "valueUsd"))),
    Feed("motri.transport.permits", "MoTRI", "transport_permit", "validUntil", "permitNo",
         (("plate", "vehiclePlate"), ("route", "route"))),
    Feed("nbe.fx.rates", "NBE", "fx_rate", "asOf", "pair", (("rate", "rate"),)),
    Feed("moe.education.stats", "MoE", "education_stat", "reportedAt", "schoolId",
         (("region", "region"), ("students", "students"), ("teachers", "teachers"))),
)
FEED_BY_TOPIC = {f.topic: f for f in FEEDS}
FEED_TOPICS = tuple(f.topic for f in FEEDS)


def json_payload(members: tuple[tuple[str, str], ...], record: str = "record"):
    """Compact JSON of record fields in the given order; strings escaped, numbers bare."""
    return F.to_json(F.struct(*[F.col(record)[src].alias(name) for name, src in members]))


def decode_feed(frames: DataFrame, registry: list[dict], topic: str, with_record: bool = True) -> DataFrame:
    """Frames of one feed topic with ``schema_id``, ``decode_error`` and ``record``.

    A value decodes when it is byte 0, the 8-byte id of a schema registered
    for the topic's value artifact, then a body using exactly all bytes.
    """
    return decode_feeds(frames, registry, (topic,), with_record)


def decode_feeds(frames: DataFrame, registry: list[dict], topics=FEED_TOPICS,
                 with_record: bool = True) -> DataFrame:
    """Frames of the given feed topics decoded in one pass.

    The feed records have disjoint field names, so one ``record`` struct
    holds every feed's fields; a row fills those of its own topic.
    """
    layouts = {t: topic_schemas(registry, t) for t in topics}
    return decode_frames(frames.where(F.col("topic").isin(*topics)), layouts, FEED_ID_BYTES, with_record)


def decoded_feed(frames: DataFrame, registry: list[dict], topic: str) -> DataFrame:
    """Only the decoded messages of one feed topic; other rows are dropped."""
    return decode_feed(frames, registry, topic).where(F.col("record").isNotNull())


def normalize(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Canonical events of one decoded feed, keeping the message key as text."""
    return decoded.select(
        F.col("key").cast("string").alias("msg_key"),
        F.lit(feed.source_system).alias("sourceSystem"),
        F.lit(feed.event_type).alias("eventType"),
        F.col("record")[feed.time_field].alias("eventTime"),
        F.col("record")[feed.key_field].alias("key"),
        json_payload(feed.payload).alias("payload"),
    )


def normalize_tax_payment(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, FEED_BY_TOPIC["mor.tax.payments"])


def normalize_trade_permit(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, FEED_BY_TOPIC["ecc.trade.permits"])


def normalize_transport_permit(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, FEED_BY_TOPIC["motri.transport.permits"])


def normalize_fx_rate(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, FEED_BY_TOPIC["nbe.fx.rates"])


def normalize_education_stat(decoded: DataFrame) -> DataFrame:
    return normalize(decoded, FEED_BY_TOPIC["moe.education.stats"])


def unify_feeds(events: list[DataFrame]) -> DataFrame:
    """UNION ALL of canonical events; duplicates kept, no order between feeds."""
    return reduce(DataFrame.unionByName, events)


def canonical_events(decoded: DataFrame, feeds=FEEDS) -> DataFrame:
    """Canonical events of decoded messages of several feeds, in one projection.

    Equivalent to normalising each feed and unioning them, but the decoded
    frames are read once: each canonical column picks its source field by
    the row's topic.
    """
    def by_topic(value_of):
        expr = None
        for f in feeds:
            v = value_of(f)
            expr = F.when(F.col("topic") == f.topic, v) if expr is None else expr.when(F.col("topic") == f.topic, v)
        return expr

    return decoded.where(F.col("record").isNotNull()).select(
        F.col("key").cast("string").alias("msg_key"),
        by_topic(lambda f: F.lit(f.source_system)).alias("sourceSystem"),
        by_topic(lambda f: F.lit(f.event_type)).alias("eventType"),
        by_topic(lambda f: F.col("record")[f.time_field]).alias("eventTime"),
        by_topic(lambda f: F.col("record")[f.key_field].cast("string")).alias("key"),
        by_topic(lambda f: json_payload(f.payload)).alias("payload"),
    )


def unified_events(frames: DataFrame, registry: list[dict]) -> DataFrame:
    """Decode the five feed topics in one pass and merge them into canonical events."""
    return canonical_events(decode_feeds(frames, registry))


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per broker message (topic, partition, offset)."""
    return frames.dropDuplicates(["topic", "partition", "offset"])
