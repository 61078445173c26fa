"""Banking reports over current accounts and transactions.

Current transactions and accounts come from the latest-change merge; posted
means the status, trimmed and upper-cased, is ``POSTED``. Amounts stay exact
decimals; day boundaries are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.conversions import micros_to_timestamp, norm_code, tagged, to_sql_types
from tidewater.operators.changes import dedupe_messages
from tidewater.operators.frames import latest_topic_schema, record_type
from tidewater.operators.scans import blocked_scan, blocked_scans, top_k
from tidewater.plans.current_state import (CURRENT_ACCOUNTS_SQL, CURRENT_TXNS_SQL, current_accounts,
                                           current_txns)
from tidewater.sources.tables import ACCOUNT_CHANGES, CHANGE_SCHEMAS, TXN_CHANGES, load_registry, read_table

MICROS_PER_HOUR = 3_600_000_000
OFFSETS_PER_BUCKET = 1 << 16

POSTED_TXNS_SQL = f"SELECT * FROM ({CURRENT_TXNS_SQL}) WHERE upper(trim(after.status)) = 'POSTED'"


TXN_REPORT_FIELDS = ["txn_id", "txn_date", "account_id", "channel", "amount_etb", "currency", "status"]


def posted_txns(spark: SparkSession, data_dir: str, fields: list[str] = TXN_REPORT_FIELDS) -> DataFrame:
    """Current transactions whose status is POSTED, carrying ``fields`` of their image."""
    return current_txns(spark, data_dir, fields).where(norm_code("after.status") == "POSTED")


def _day(micros_col: str):
    return F.to_date(micros_to_timestamp(micros_col))


# ---------------------------------------------------------------- txn_status_transitions

TXN_STATUS_TRANSITIONS_SQL = f"""
SELECT before.status AS from_status, after.status AS to_status, count(*) AS changes,
       count(DISTINCT after.txn_id) AS txns
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM {TXN_CHANGES} WHERE op = 'u')
GROUP BY ALL
"""


def txn_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How updates move transactions between statuses (before image to after image)."""
    ups = read_table(spark, data_dir, TXN_CHANGES).where(F.col("op") == "u").select(
        "kafka_partition", "kafka_offset", F.col("before.status").alias("from_status"),
        F.col("after.status").alias("to_status"), F.col("after.txn_id").alias("txn_id"))
    ups = dedupe_messages(ups, ("kafka_partition", "kafka_offset"))
    return ups.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("txn_id").alias("txns"))


# ---------------------------------------------------------------- daily_posted_txn_totals

DAILY_POSTED_TXN_TOTALS_SQL = f"""
SELECT CAST(make_timestamp(after.txn_date) AS DATE) AS day, after.channel AS channel, count(*) AS txns,
       CAST(sum(after.amount_etb) AS DECIMAL(28, 2)) AS amount_etb,
       count(DISTINCT upper(trim(after.currency))) AS currencies
FROM ({POSTED_TXNS_SQL}) GROUP BY ALL
"""


def daily_posted_txn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted birr totals per UTC day and channel."""
    p = posted_txns(spark, data_dir)
    return p.groupBy(_day("after.txn_date").alias("day"), F.col("after.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("after.amount_etb").cast("decimal(28,2)").alias("amount_etb"),
        F.count_distinct(norm_code("after.currency")).alias("currencies"))


# ---------------------------------------------------------------- account_txn_enrichment

ACCOUNT_TXN_ENRICHMENT_SQL = f"""
SELECT t.after.txn_id AS txn_id, t.after.account_id AS account_id, t.after.txn_type AS txn_type,
       t.after.amount_etb AS amount_etb, a.after.account_no AS account_no, a.after.branch_id AS branch_id,
       a.after.account_type AS account_type, a.after.status AS account_status,
       a.after.customer_id AS customer_id
FROM ({CURRENT_TXNS_SQL}) t LEFT JOIN ({CURRENT_ACCOUNTS_SQL}) a ON t.after.account_id = a.after.account_id
"""


def account_txn_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current transaction with its account's current attributes (left join).

    The join shuffles on account_id; adaptive execution splits the hot
    shared account's partition and turns the join into a broadcast when the
    measured account side is small.
    """
    t = current_txns(spark, data_dir, ["txn_id", "account_id", "txn_type", "amount_etb"]).select(
        F.col("after.txn_id").alias("txn_id"), F.col("after.account_id").alias("account_id"),
        F.col("after.txn_type").alias("txn_type"), F.col("after.amount_etb").alias("amount_etb"))
    a = current_accounts(spark, data_dir, ["account_no", "branch_id", "account_type", "status",
                                           "customer_id"]).select(
        F.col("account_id"), F.col("after.account_no").alias("account_no"),
        F.col("after.branch_id").alias("branch_id"), F.col("after.account_type").alias("account_type"),
        F.col("after.status").alias("account_status"), F.col("after.customer_id").alias("customer_id"))
    return t.join(a, "account_id", "left").select(
        "txn_id", "account_id", "txn_type", "amount_etb", "account_no", "branch_id", "account_type",
        "account_status", "customer_id")


# ---------------------------------------------------------------- account_running_balance

ACCOUNT_RUNNING_BALANCE_SQL = f"""
SELECT after.txn_id AS txn_id, after.account_id AS account_id, make_timestamp(after.txn_date) AS txn_time,
       after.amount_etb AS amount_etb,
       CAST(sum(after.amount_etb) OVER w AS DECIMAL(28, 2)) AS running_etb,
       row_number() OVER w AS seq
FROM ({POSTED_TXNS_SQL})
WINDOW w AS (PARTITION BY after.account_id ORDER BY after.txn_date, after.txn_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running posted birr total per account in transaction-time order.

    A blocked scan keyed by account and bucketed by transaction hour: the
    shared account's rows are summed hour by hour in parallel, and only the
    per-hour subtotals are carried forward in order.
    """
    p = posted_txns(spark, data_dir).select(
        F.col("after.txn_id").alias("txn_id"), F.col("after.account_id").alias("account_id"),
        F.col("after.txn_date").alias("txn_date"), F.col("after.amount_etb").alias("amount_etb"))
    bucket = F.floor(F.col("txn_date") / MICROS_PER_HOUR)
    order = ["txn_date", "txn_id"]
    counted = blocked_scans(p, ["account_id"], order, bucket, [("amount_etb", "sum", "running_etb", "through"),
                                                               (F.lit(1), "sum", "seq", "through")])
    return counted.select("txn_id", "account_id", micros_to_timestamp("txn_date").alias("txn_time"),
                          "amount_etb", F.col("running_etb").cast("decimal(28,2)").alias("running_etb"),
                          F.col("seq").cast("bigint").alias("seq"))


# ---------------------------------------------------------------- top_accounts_per_day

TOP_ACCOUNTS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, account_id, turnover_etb, txns FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY turnover_etb DESC, account_id) AS rank FROM (
    SELECT CAST(make_timestamp(after.txn_date) AS DATE) AS day, after.account_id AS account_id,
           CAST(sum(after.amount_etb) AS DECIMAL(28, 2)) AS turnover_etb, count(*) AS txns
    FROM ({POSTED_TXNS_SQL}) GROUP BY ALL))
WHERE rank <= 3
"""


def top_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three accounts with the largest posted birr turnover on each UTC day."""
    p = posted_txns(spark, data_dir)
    per = p.groupBy(_day("after.txn_date").alias("day"), F.col("after.account_id").alias("account_id")).agg(
        F.sum("after.amount_etb").cast("decimal(28,2)").alias("turnover_etb"), F.count(F.lit(1)).alias("txns"))
    top = top_k(per, ["day"], [F.col("turnover_etb").desc(), F.col("account_id").asc()], 3,
                salt_cols=["account_id"])
    return top.select("day", F.col("rank").cast("int").alias("rank"), "account_id", "turnover_etb", "txns")


# ---------------------------------------------------------------- account_rollup_by_branch_type

ACCOUNT_ROLLUP_BY_BRANCH_TYPE_SQL = f"""
SELECT CAST(CASE grouping(branch_id, account_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       branch_id, account_type, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
FROM (SELECT after.branch_id AS branch_id, upper(trim(after.account_type)) AS account_type,
             after.balance AS balance FROM ({CURRENT_ACCOUNTS_SQL}))
GROUP BY ROLLUP (branch_id, account_type)
"""


def account_rollup_by_branch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and balances per branch and account type, with branch subtotals and a total."""
    a = current_accounts(spark, data_dir, ["branch_id", "account_type", "balance"]).select(
        F.col("after.branch_id").alias("branch_id"), norm_code("after.account_type").alias("account_type"),
        F.col("after.balance").alias("balance"))
    r = a.rollup("branch_id", "account_type").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast("decimal(28,2)").alias("balance"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return r.select(level.alias("level"), "branch_id", "account_type", "accounts", "balance")


# ---------------------------------------------------------------- account_dormancy

DORMANCY_AS_OF = "2025-06-30 00:00:00"
DORMANCY_DAYS = 90

ACCOUNT_DORMANCY_SQL = f"""
WITH a AS (SELECT after.account_id AS account_id FROM ({CURRENT_ACCOUNTS_SQL})
           WHERE upper(trim(after.status)) = 'ACTIVE'),
     t AS (SELECT after.account_id AS account_id, max(make_timestamp(after.txn_date)) AS last_txn_time
           FROM ({POSTED_TXNS_SQL})
           WHERE make_timestamp(after.txn_date) < TIMESTAMP '{DORMANCY_AS_OF}' GROUP BY 1)
SELECT a.account_id, t.last_txn_time FROM a LEFT JOIN t USING (account_id)
WHERE t.last_txn_time IS NULL
   OR t.last_txn_time < TIMESTAMP '{DORMANCY_AS_OF}' - INTERVAL {DORMANCY_DAYS} DAY
"""


def account_dormancy(spark: SparkSession, data_dir: str, as_of: str = DORMANCY_AS_OF,
                     days: int = DORMANCY_DAYS) -> DataFrame:
    """Active accounts with no posted transaction in the ``days`` before ``as_of`` (UTC)."""
    cutoff = F.to_timestamp(F.lit(as_of))
    active = current_accounts(spark, data_dir, ["status"]).where(norm_code("after.status") == "ACTIVE").select("account_id")
    last = (posted_txns(spark, data_dir)
            .select(F.col("after.account_id").alias("account_id"),
                    micros_to_timestamp("after.txn_date").alias("t"))
            .where(F.col("t") < cutoff)
            .groupBy("account_id").agg(F.max("t").alias("last_txn_time")))
    joined = active.join(last, "account_id", "left")
    return joined.where(F.col("last_txn_time").isNull()
                        | (F.col("last_txn_time") < cutoff - F.expr(f"INTERVAL {days} DAYS"))) \
        .select("account_id", "last_txn_time")


# ---------------------------------------------------------------- sketches

def approx_amount_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile posted birr amount per channel (mergeable quantile sketch)."""
    p = posted_txns(spark, data_dir)
    q = F.percentile_approx(F.col("after.amount_etb"), [0.5, 0.95], 10000)
    return p.groupBy(F.col("after.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p95"))


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten counterparties named by the most transaction messages.

    Counts are exact (a partially aggregated group-by, so a dominant name is
    combined map-side), which is within any error bound; the ten largest are
    picked with a salted top-k so no task sorts every counterparty.
    """
    msgs = dedupe_messages(read_table(spark, data_dir, TXN_CHANGES).where(F.col("after").isNotNull()).select(
        "topic", "kafka_partition", "kafka_offset", F.col("after.counterparty").alias("cp")))
    cp = F.trim(F.col("cp"))
    counts = (msgs.select(cp.alias("counterparty")).where(F.col("counterparty").isNotNull()
                                                          & (F.col("counterparty") != ""))
              .groupBy("counterparty").agg(F.count(F.lit(1)).alias("n")))
    top = top_k(counts, [], [F.col("n").desc(), F.col("counterparty").asc()], 10, salt_cols=["counterparty"])
    return top.select("counterparty", F.col("n").cast("double").alias("count_est"))


# ---------------------------------------------------------------- logical_types

LOGICAL_TYPES_SQL = f"""
SELECT DISTINCT topic, kafka_partition, kafka_offset, after.account_id AS entity_id,
       DATE '1970-01-01' + after.opened_date AS as_date, CAST(NULL AS TIMESTAMP) AS as_time,
       after.balance AS amount
FROM {ACCOUNT_CHANGES} WHERE after IS NOT NULL
UNION ALL
SELECT DISTINCT topic, kafka_partition, kafka_offset, after.txn_id, CAST(NULL AS DATE),
       make_timestamp(after.txn_date), after.amount
FROM {TXN_CHANGES} WHERE after IS NOT NULL
"""


def _sql_rows(spark: SparkSession, data_dir: str, table: str, silver_topic: str) -> DataFrame:
    """Distinct row images of a banking table in SQL types, by the tags of its silver topic's schema."""
    changes = dedupe_messages(read_table(spark, data_dir, table).where(F.col("after").isNotNull()))
    rows = changes.select("topic", "kafka_partition", "kafka_offset", "after.*")
    schema = latest_topic_schema(load_registry(spark, data_dir, CHANGE_SCHEMAS), silver_topic)
    return to_sql_types(tagged(rows, record_type([schema])))


def logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banking wire types as SQL types, by their schema tags: days to DATE, microseconds to TIMESTAMP."""
    accounts = _sql_rows(spark, data_dir, ACCOUNT_CHANGES, "silver.accounts")
    txns = _sql_rows(spark, data_dir, TXN_CHANGES, "silver.transactions")
    message = ("topic", "kafka_partition", "kafka_offset")
    return accounts.select(
        *message, F.col("account_id").alias("entity_id"), F.col("opened_date").alias("as_date"),
        F.lit(None).cast("timestamp").alias("as_time"), F.col("balance").alias("amount")).unionByName(txns.select(
            *message, F.col("txn_id").alias("entity_id"), F.lit(None).cast("date").alias("as_date"),
            F.col("txn_date").alias("as_time"), "amount"))


# ---------------------------------------------------------------- restated_daily_totals

RESTATED_DAILY_TOTALS_SQL = f"""
WITH c AS (SELECT coalesce(after.txn_id, before.txn_id) AS id, kafka_offset, kafka_timestamp, after,
                  CAST(make_timestamp(after.txn_date) AS DATE) AS day
           FROM {TXN_CHANGES} WHERE CASE WHEN after IS NULL THEN before.txn_id ELSE after.txn_id END IS NOT NULL),
     days AS (SELECT DISTINCT day, CAST(day + INTERVAL 2 DAY AS TIMESTAMP) AS cutoff FROM c WHERE day IS NOT NULL),
     s AS (SELECT days.day AS published, arg_max(struct_pack(a := c.after, d := c.day), kafka_offset) AS state
           FROM days JOIN c ON c.kafka_timestamp < days.cutoff GROUP BY days.day, c.id),
     f AS (SELECT arg_max(struct_pack(a := after, d := day), kafka_offset) AS state FROM c GROUP BY id),
     t AS (SELECT state.d AS day, 1 AS first, coalesce(state.a.amount_etb, 0) AS etb, state.a.status AS status
           FROM s WHERE state.d = published
           UNION ALL SELECT state.d, 0, coalesce(state.a.amount_etb, 0), state.a.status FROM f)
SELECT day, count(*) FILTER (WHERE first = 1) AS first_txns,
       CAST(coalesce(sum(etb) FILTER (WHERE first = 1), 0) AS DECIMAL(28, 2)) AS first_etb,
       count(*) FILTER (WHERE first = 0) AS final_txns,
       CAST(coalesce(sum(etb) FILTER (WHERE first = 0), 0) AS DECIMAL(28, 2)) AS final_etb,
       CAST(final_etb - first_etb AS DECIMAL(28, 2)) AS restated_etb
FROM t WHERE day IS NOT NULL AND upper(trim(status)) = 'POSTED' GROUP BY day
"""


def restated_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's posted total as it stood a full day after its end, against what it is now.

    A version of a transaction counts in its day's first figure if it had
    arrived by then and no later one had, and in the final figure if no later
    one exists. So one scan along each transaction's changes gives both.
    """
    img = F.coalesce("after", "before")
    changes = dedupe_messages(read_table(spark, data_dir, TXN_CHANGES).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", img["txn_id"].alias("txn_id"),
        _day("after.txn_date").alias("day"), F.coalesce("after.amount_etb", F.lit(0)).alias("etb"),
        (norm_code("after.status") == "POSTED").alias("posted")).where("txn_id is not null"))
    scanned = blocked_scan(changes, ["txn_id"], ["kafka_offset"], F.floor(F.col("kafka_offset") / OFFSETS_PER_BUCKET),
                           "kafka_timestamp", "min", "replaced_at", "following")
    cutoff = F.date_add("day", 2).cast("timestamp")
    first = (F.col("kafka_timestamp") < cutoff) & F.coalesce(F.col("replaced_at") >= cutoff, F.lit(True))
    final = F.col("replaced_at").isNull()

    def total(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("etb"))), F.lit(0)).cast("decimal(28,2)")

    return (scanned.where(F.col("posted") & F.col("day").isNotNull() & (first | final)).groupBy("day")
            .agg(F.count_if(first).alias("first_txns"), total(first).alias("first_etb"),
                 F.count_if(final).alias("final_txns"), total(final).alias("final_etb"))
            .withColumn("restated_etb", (F.col("final_etb") - F.col("first_etb")).cast("decimal(28,2)")))


# ---------------------------------------------------------------- account_balance_drift

ACCOUNT_BALANCE_DRIFT_SQL = f"""
WITH p AS (SELECT after.account_id AS account_id, CAST(sum(after.amount_etb) AS DECIMAL(28, 2)) AS posted_etb,
                  count(*) AS posted_txns FROM ({POSTED_TXNS_SQL}) GROUP BY 1)
SELECT a.after.account_id AS account_id, a.after.balance AS balance, coalesce(p.posted_etb, 0) AS posted_etb,
       coalesce(p.posted_txns, 0) AS posted_txns,
       CAST(a.after.balance - coalesce(p.posted_etb, 0) AS DECIMAL(29, 2)) AS drift_etb
FROM ({CURRENT_ACCOUNTS_SQL}) a LEFT JOIN p ON p.account_id = a.after.account_id
"""


def account_balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current account, its stored balance against the sum of its current posted transactions.

    A reconciliation view for the banking silver tables: a large drift
    points at missing or duplicated transaction changes, or at balances
    maintained outside the ledger. Transactions are aggregated per account
    before the join, so the join sees one row per account on each side.
    """
    posted = posted_txns(spark, data_dir, ["txn_id", "account_id", "amount_etb", "status"]).groupBy(
        F.col("after.account_id").alias("account_id")).agg(
        F.sum("after.amount_etb").cast("decimal(28,2)").alias("posted_etb"),
        F.count(F.lit(1)).alias("posted_txns"))
    accounts = current_accounts(spark, data_dir, ["balance"]).select(
        "account_id", F.col("after.balance").alias("balance"))
    joined = accounts.join(posted, "account_id", "left")
    posted_etb = F.coalesce("posted_etb", F.lit(0).cast("decimal(28,2)"))
    return joined.select("account_id", "balance", posted_etb.alias("posted_etb"),
                         F.coalesce("posted_txns", F.lit(0)).cast("bigint").alias("posted_txns"),
                         (F.col("balance") - posted_etb).cast("decimal(29,2)").alias("drift_etb"))
