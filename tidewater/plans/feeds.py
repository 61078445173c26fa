"""Agency-feed jobs and reports over decoded feed messages.

A feed message counts when its value is byte 0, the 8-byte id of a schema
registered under ``<topic>-value``, then an Avro body using exactly all
remaining bytes. Reports count each broker message once, so repeated
deliveries are dropped before decoding (which also spares the Python stage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.conversions import norm_code
from tidewater.operators.feeds import FEED_TOPICS, decode_feeds, decoded_feed, dedupe_frames, unified_events
from tidewater.operators.frames import quarantine_columns
from tidewater.operators.scans import blocked_scan, rank_all, top_k
from tidewater.plans.current_state import current_txns
from tidewater.sources.tables import load_registry, read_frames

MICROS_PER_HOUR = 3_600_000_000


def feed_rows(spark: SparkSession, data_dir: str, topic: str, distinct: bool = True) -> DataFrame:
    """Decoded messages of one feed topic: frame metadata plus the record's fields."""
    frames = read_frames(spark, data_dir).where(F.col("topic") == topic)
    if distinct:
        frames = dedupe_frames(frames)
    dec = decoded_feed(frames, load_registry(spark, data_dir), topic)
    return dec.select("topic", "partition", "offset", "timestamp", "key", "record.*")


def _latest_by(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Row with the greatest ``order_cols`` per ``key`` (partially aggregated)."""
    rest = [c for c in df.columns if c != key]
    m = F.max_by(F.struct(*rest), F.struct(*order_cols))
    return df.groupBy(key).agg(m.alias("_m")).select(key, "_m.*")


# ---------------------------------------------------------------- unify

EVENT_SCHEMA = "sourceSystem string, eventType string, eventTime timestamp, key string, payload string"


def unify_agency_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical events of the five feed topics, as published by the streaming unifier.

    Runs :func:`stream_unify_agency_feeds` (events to the unified topic keyed
    by the message key, undecodable frames to quarantine, checkpointed) and
    reads the published events back. Repeated deliveries are kept.
    """
    from tidewater.operators.feeds import UNIFIED_TOPIC
    from tidewater.sinks.topics import read_topic

    run_dir = stream_unify_agency_feeds(spark, data_dir)
    published = read_topic(spark, f"{run_dir}/topics", UNIFIED_TOPIC)
    return published.select(F.col("key").cast("string").alias("msg_key"),
                            F.from_json(F.col("value").cast("string"), EVENT_SCHEMA).alias("e")).select(
        "msg_key", "e.sourceSystem", "e.eventType", "e.eventTime", "e.key", "e.payload")


def stream_unify_agency_feeds(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> str:
    """Run the feed unifier as a stream: events to the unified topic, bad frames to quarantine.

    No watermark is set on event time: transport permits carry future
    expiry times. Returns the run folder holding ``topics`` and the lakehouse.
    """
    from tidewater.session import new_run_dir
    from tidewater.sinks.tables import Lakehouse
    from tidewater.sources.tables import TOPIC_FRAMES, table_path
    from tidewater.streaming.jobs import start_unify_job
    from tidewater.streaming.runtime import drain, file_stream

    run_dir = run_dir or new_run_dir(spark, "unify")
    drain(start_unify_job(file_stream(spark, table_path(data_dir, TOPIC_FRAMES)), load_registry(spark, data_dir),
                          Lakehouse(spark, f"{run_dir}/lakehouse"), f"{run_dir}/topics", f"{run_dir}/checkpoint"))
    return run_dir


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed topics into decoded messages and a quarantine of undecodable ones.

    Frames are decoded once and written in one pass, partitioned by outcome
    (``good`` with the decoded record, ``quarantine`` with the error text and
    the raw bytes); a null value is not an error and goes to neither. Returns
    the quarantine, read back, with each bad message's bytes in base64.
    """
    from tidewater.session import new_run_dir

    registry = load_registry(spark, data_dir)
    dec = decode_feeds(read_frames(spark, data_dir), registry, with_record=bool(registry))
    out = new_run_dir(spark, "feed-split") + "/feed_messages"
    split = dec.where(F.col("value").isNotNull()).withColumn(
        "outcome", F.when(F.col("decode_error").isNull(), "good").otherwise("quarantine"))
    split.write.partitionBy("outcome").parquet(out)
    bad = spark.read.schema(split.schema).parquet(out).where(F.col("outcome") == "quarantine")
    return bad.select("topic", "partition", "offset", quarantine_columns()[1])


def feed_events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decoded feed messages per source system and UTC hour of event time."""
    frames = dedupe_frames(read_frames(spark, data_dir).where(F.col("topic").isin(*FEED_TOPICS)))
    events = unified_events(frames, load_registry(spark, data_dir))
    return events.groupBy(F.col("sourceSystem").alias("source_system"),
                          F.date_trunc("hour", "eventTime").alias("hour")).agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- FX

def fx_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rate per currency pair (greatest asOf, then partition and offset)."""
    fx = feed_rows(spark, data_dir, "nbe.fx.rates")
    m = F.max_by(F.struct("asOf", "rate"), F.struct("asOf", "partition", "offset"))
    return fx.groupBy("pair").agg(m.alias("_m"), F.count(F.lit(1)).alias("quotes")).select(
        "pair", F.col("_m.asOf").alias("as_of"), F.col("_m.rate").alias("rate"), "quotes")


def fx_hourly_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low, close and mean rate per pair."""
    fx = feed_rows(spark, data_dir, "nbe.fx.rates")
    order = F.struct("asOf", "partition", "offset")
    return fx.groupBy("pair", F.date_trunc("hour", "asOf").alias("hour")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min_by("rate", order).alias("open"),
        F.max("rate").alias("high"), F.min("rate").alias("low"), F.max_by("rate", order).alias("close"),
        F.avg("rate").alias("mean")).select("pair", "hour", "quotes", "open", "high", "low", "close", "mean")


FX_PAIRS = {"USD": "USD/ETB", "EUR": "EUR/ETB"}


def fx_converted_txn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-currency transactions converted at the rate in force at transaction time.

    An as-of join: for each transaction, the quote of its pair with the
    greatest asOf not after the transaction time (ties by partition and
    offset). Quotes and transactions are merged into one stream per pair and
    scanned in time order with a blocked scan over hour buckets, so no pair's
    whole history lands in one task and no transaction is paired with every
    quote of its day.
    """
    txns = current_txns(spark, data_dir, ["txn_id", "currency", "txn_date", "amount"]).select(
        F.col("after.txn_id").alias("txn_id"), norm_code("after.currency").alias("currency"),
        F.col("after.txn_date").alias("t"), F.col("after.amount").alias("amount")) \
        .where(F.col("currency").isin(*FX_PAIRS))
    pair_of = F.create_map(*[x for k, v in FX_PAIRS.items() for x in (F.lit(k), F.lit(v))])
    txns = txns.withColumn("pair", pair_of[F.col("currency")])
    fx = feed_rows(spark, data_dir, "nbe.fx.rates").where(F.col("pair").isin(*FX_PAIRS.values()))
    quote = F.struct(F.col("asOf").alias("as_of"), F.col("partition").alias("p"), F.col("offset").alias("o"),
                     F.col("rate").alias("rate"))
    q_rows = fx.select("pair", F.unix_micros("asOf").alias("t"), F.lit(0).alias("kind"),
                       F.lit(None).cast("long").alias("txn_id"), F.lit(None).cast("string").alias("currency"),
                       F.lit(None).cast("decimal(18,2)").alias("amount"), quote.alias("q"))
    t_rows = txns.select("pair", "t", F.lit(1).alias("kind"), "txn_id", "currency", "amount",
                         F.lit(None).cast(q_rows.schema["q"].dataType).alias("q"))
    merged = q_rows.unionByName(t_rows)
    scanned = blocked_scan(merged, ["pair"], ["t", "kind"], F.floor(F.col("t") / MICROS_PER_HOUR),
                           "q", "max", "_best", frame="through")
    out = scanned.where(F.col("kind") == 1)
    return out.select("txn_id", "currency", F.col("_best.rate").alias("rate"), F.col("_best.as_of").alias("as_of"),
                      (F.col("amount").cast("double") * F.col("_best.rate")).alias("amount_fx_etb"))


# ---------------------------------------------------------------- tax

def _tax_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = feed_rows(spark, data_dir, "mor.tax.payments")
    return _latest_by(pay.select("paymentId", "tin", "amount", "currency", "paidAt", "partition", "offset"),
                      "paymentId", ["partition", "offset"])


def tax_payments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tax collections per currency (one message per payment id)."""
    pay = _tax_payments(spark, data_dir)
    return pay.groupBy(F.to_date("paidAt").alias("day"), norm_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"),
        F.count_distinct("tin").alias("payers"))


def tax_top_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten taxpayers who paid the most in birr."""
    pay = _tax_payments(spark, data_dir).where(norm_code("currency") == "ETB")
    per = pay.groupBy("tin").agg(F.sum("amount").alias("paid"), F.count(F.lit(1)).alias("payments"))
    top = top_k(per, [], [F.col("paid").desc(), F.col("tin").asc()], 10, salt_cols=["tin"])
    return top.select(F.col("rank").cast("int").alias("rank"), "tin", "paid", "payments")


# ---------------------------------------------------------------- trade, transport, education

def trade_value_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities ranked by total declared value of trade permits.

    The ranking runs on the aggregated table, one row per commodity, in ranges of value.
    """
    permits = _latest_by(feed_rows(spark, data_dir, "ecc.trade.permits").select(
        "permitId", "companyName", "commodity", "valueUsd", "partition", "offset"), "permitId",
        ["partition", "offset"])
    per = permits.groupBy(F.lower(F.trim("commodity")).alias("commodity_norm")).agg(
        F.count(F.lit(1)).alias("permits"), F.sum("valueUsd").alias("value_usd"),
        F.count_distinct("companyName").alias("companies"))
    ranked = rank_all(spark, per, [F.col("value_usd").desc(), F.col("commodity_norm").asc()])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


TRANSPORT_AS_OF = "2025-06-01 00:00:00"


def transport_permits_expiring(spark: SparkSession, data_dir: str, as_of: str = TRANSPORT_AS_OF,
                               days: int = 30) -> DataFrame:
    """Transport permits whose validity ends within ``days`` days from ``as_of`` (UTC)."""
    tp = _latest_by(feed_rows(spark, data_dir, "motri.transport.permits").select(
        "permitNo", "vehiclePlate", "route", "validUntil", "partition", "offset"), "permitNo",
        ["partition", "offset"])
    start = F.to_timestamp(F.lit(as_of))
    end = start + F.expr(f"INTERVAL {days} DAYS")
    hit = tp.where((F.col("validUntil") >= start) & (F.col("validUntil") < end))
    days_left = F.floor((F.unix_micros("validUntil") - F.unix_micros(start)) / 86_400_000_000).cast("int")
    return hit.select(F.col("permitNo").alias("permit_no"), F.col("vehiclePlate").alias("vehicle_plate"),
                      "route", F.col("validUntil").alias("valid_until"), days_left.alias("days_left"))


def education_ratio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per teacher by region, from each school's latest report."""
    rep = _latest_by(feed_rows(spark, data_dir, "moe.education.stats").select(
        "schoolId", "region", "students", "teachers", "reportedAt", "partition", "offset"), "schoolId",
        ["reportedAt", "partition", "offset"])
    per = rep.groupBy("region").agg(F.count(F.lit(1)).alias("schools"),
                                    F.sum("students").cast("bigint").alias("students"),
                                    F.sum("teachers").cast("bigint").alias("teachers"))
    return per.withColumn("ratio", F.when(F.col("teachers") != 0,
                                          F.col("students").cast("double") / F.col("teachers")))



# ---------------------------------------------------------------- feed_schema_violations

def _blank(c: str):
    return F.col(f"record.{c}").isNull() | (F.trim(F.col(f"record.{c}")) == "")


# Domain rules per feed topic: a decodable message breaks its feed's rules
# when an id or name is blank, an amount, value or rate is negative (a rate
# also when zero), a head count is negative, or a permit expires before the
# broker received it.
FEED_RULES = {
    "mor.tax.payments": lambda: _blank("paymentId") | _blank("tin") | (F.col("record.amount") < 0),
    "ecc.trade.permits": lambda: (_blank("permitId") | _blank("companyName") | _blank("commodity")
                                  | (F.col("record.valueUsd") < 0)),
    "motri.transport.permits": lambda: (_blank("permitNo") | _blank("vehiclePlate")
                                        | (F.col("record.validUntil") < F.col("timestamp"))),
    "nbe.fx.rates": lambda: _blank("pair") | (F.col("record.rate") <= 0),
    "moe.education.stats": lambda: (_blank("schoolId") | _blank("region") | (F.col("record.students") < 0)
                                    | (F.col("record.teachers") < 0)),
}


def feed_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed topic and UTC day of broker time: messages, undecodable ones and rule breakers.

    Each broker message counts once. Tombstones (null values) are counted as
    messages but are neither undecodable nor checked against the rules.
    """
    frames = dedupe_frames(read_frames(spark, data_dir).where(F.col("topic").isin(*FEED_TOPICS)))
    dec = decode_feeds(frames, load_registry(spark, data_dir))
    broken = None
    for topic, rule in FEED_RULES.items():
        cond = (F.col("topic") == topic) & rule()
        broken = cond if broken is None else broken | cond
    undecodable = F.col("value").isNotNull() & F.col("record").isNull()
    return dec.groupBy("topic", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(undecodable).alias("undecodable"),
        F.count_if(F.col("record").isNotNull() & F.coalesce(broken, F.lit(False))).alias("violations"))
