"""Current-state and history tables folded from the change log.

The latest change of a key is the one with the highest log offset (a key
always lands in one broker partition). Keys whose latest change is a delete
are absent; an update after a delete brings the key back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decimals import normalized_number, vsd_text
from tidewater.operators.changes import flatten_image, history_intervals, latest_per_key
from tidewater.session import new_run_dir
from tidewater.sinks.state import KeyedStateTable
from tidewater.sources.tables import (ACCOUNT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES,
                                      PERMIT_CHANGES, TXN_CHANGES, read_table, table_path)
from tidewater.streaming.jobs import current_state_handler, current_state_table
from tidewater.streaming.runtime import drain, file_stream, run_batches

PERMIT_KEY = ["LPCO_NO", "LPCO_SN"]
ACCOUNT_KEY = ["account_id"]
TXN_KEY = ["txn_id"]
COMMODITY_KEY = ["LPCO_CMDT_SN"]


def _latest_sql(table: str, key_exprs: str, extra_where: str = "") -> str:
    """DuckDB: the latest change per key by highest offset, live keys only."""
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key_exprs} ORDER BY kafka_offset DESC) AS _rn
  FROM (SELECT *, CASE WHEN after IS NOT NULL THEN after ELSE before END AS _img FROM {table}) t
  {extra_where}
) WHERE _rn = 1 AND after IS NOT NULL"""


CURRENT_PERMITS_SQL = _latest_sql(PERMIT_CHANGES, "_img.LPCO_NO, _img.LPCO_SN")
CURRENT_ACCOUNTS_SQL = _latest_sql(ACCOUNT_CHANGES, "_img.account_id")
CURRENT_TXNS_SQL = _latest_sql(TXN_CHANGES, "_img.txn_id")
CURRENT_COMMODITIES_SQL = _latest_sql(COMMODITY_CHANGES, "_img.LPCO_CMDT_SN",
                                      "WHERE _img.LPCO_CMDT_SN IS NOT NULL")


def current_permits(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Live permits: key fields, ``after`` of the latest change and ``change_offset``."""
    return latest_per_key(read_table(spark, data_dir, PERMIT_CHANGES), PERMIT_KEY, image_fields=fields)


def current_accounts(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    return latest_per_key(read_table(spark, data_dir, ACCOUNT_CHANGES), ACCOUNT_KEY, image_fields=fields)


def current_txns(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    return latest_per_key(read_table(spark, data_dir, TXN_CHANGES), TXN_KEY, image_fields=fields)


def current_commodities(spark: SparkSession, data_dir: str, fields: list[str] | None = None) -> DataFrame:
    return latest_per_key(read_table(spark, data_dir, COMMODITY_CHANGES), COMMODITY_KEY,
                          drop_null_keys=True, image_fields=fields)


def merge_changes(changes: DataFrame, run_dir: str, key_fields: list[str]) -> KeyedStateTable:
    """Merge every micro-batch of a change stream into a keyed table with all image fields; drains the stream.

    A restart with the same ``run_dir`` goes on from the batches merged so far.
    """
    payload = [f for f in changes.schema["after"].dataType.fieldNames() if f not in key_fields]
    state = current_state_table(changes, f"{run_dir}/state", key_fields, payload)
    drain(run_batches(changes, current_state_handler(state, key_fields, payload), f"{run_dir}/checkpoint"))
    return state


def _merged_table(spark: SparkSession, data_dir: str, table: str, key_fields: list[str]) -> DataFrame:
    """The live rows of a source table, all image fields in their order and ``change_offset``."""
    changes = file_stream(spark, table_path(data_dir, table))
    state = merge_changes(changes, new_run_dir(spark, f"state-{table}"), key_fields)
    fields = changes.schema["after"].dataType.fieldNames()
    return state.read().where("live").select(*[f.lower() for f in fields], "change_offset")


PERMIT_CURRENT_STATE_SQL = f"""
SELECT unnest(after), kafka_offset AS change_offset FROM ({CURRENT_PERMITS_SQL})
"""


def permit_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current permit table: one row per live permit, all image fields and change offset."""
    return _merged_table(spark, data_dir, PERMIT_CHANGES, PERMIT_KEY)


ACCOUNT_CURRENT_STATE_SQL = f"""
SELECT unnest(after), kafka_offset AS change_offset FROM ({CURRENT_ACCOUNTS_SQL})
"""


def account_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current accounts table with deletes applied."""
    return _merged_table(spark, data_dir, ACCOUNT_CHANGES, ACCOUNT_KEY)


TXN_CURRENT_STATE_SQL = f"""
SELECT unnest(after), kafka_offset AS change_offset FROM ({CURRENT_TXNS_SQL})
"""


def txn_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current transactions table: each transaction with its latest status."""
    return _merged_table(spark, data_dir, TXN_CHANGES, TXN_KEY)


COMMODITY_CURRENT_STATE_SQL = f"""
SELECT after.LPCO_CMDT_SN AS lpco_cmdt_sn, after.LPCO_NO AS lpco_no, after.LPCO_SN AS lpco_sn,
       after.CMDT_SN AS cmdt_sn, after.UM_TP_CD AS um_tp_cd, after.APV_UNIT_VAL AS apv_unit_val,
       after.RJCT_UNIT_VAL AS rjct_unit_val, after.RTENT_UNIT_VAL AS rtent_unit_val,
       after.DEL_YN AS del_yn, kafka_offset AS change_offset
FROM ({CURRENT_COMMODITIES_SQL})
"""


def commodity_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current permit commodity lines with exact decimal quantities."""
    fields = ["LPCO_CMDT_SN", "LPCO_NO", "LPCO_SN", "CMDT_SN", "UM_TP_CD", "APV_UNIT_VAL",
              "RJCT_UNIT_VAL", "RTENT_UNIT_VAL", "DEL_YN"]
    cur = current_commodities(spark, data_dir, fields)
    return flatten_image(cur, fields, keep=["change_offset"])


SOFT_DELETED_PERMITS_SQL = f"""
SELECT after.LPCO_NO AS lpco_no, after.LPCO_SN AS lpco_sn, after.DEL_YN AS del_yn,
       after.LAST_MODFR_ID AS last_modfr_id, after.LAST_MOD_DTTM AS last_mod_dttm
FROM ({CURRENT_PERMITS_SQL}) WHERE upper(trim(after.DEL_YN)) = 'Y'
"""


def soft_deleted_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live permits whose soft-delete flag says deleted (blank- and case-insensitive)."""
    fields = ["LPCO_NO", "LPCO_SN", "DEL_YN", "LAST_MODFR_ID", "LAST_MOD_DTTM"]
    cur = current_permits(spark, data_dir, fields).where(F.upper(F.trim(F.col("after.DEL_YN"))) == "Y")
    return flatten_image(cur, fields)


ACCOUNT_STATE_AS_OF = "2025-01-01 00:00:00"

ACCOUNT_STATE_AS_OF_SQL = f"""
SELECT after.account_id AS account_id, after.status AS status, after.currency AS currency,
       after.balance AS balance, kafka_timestamp AS changed_at
FROM ({_latest_sql(ACCOUNT_CHANGES, '_img.account_id',
                   "WHERE kafka_timestamp <= TIMESTAMPTZ '" + ACCOUNT_STATE_AS_OF + "+00'")})
"""


def account_state_as_of(spark: SparkSession, data_dir: str, as_of: str = ACCOUNT_STATE_AS_OF) -> DataFrame:
    """Every account as it stood at ``as_of`` (UTC), from changes logged by then."""
    changes = read_table(spark, data_dir, ACCOUNT_CHANGES).where(
        F.col("kafka_timestamp") <= F.to_timestamp(F.lit(as_of)))
    cur = latest_per_key(changes, ACCOUNT_KEY, carry=["kafka_timestamp"],
                         image_fields=["account_id", "status", "currency", "balance"])
    return cur.select(F.col("after.account_id").alias("account_id"), F.col("after.status").alias("status"),
                      F.col("after.currency").alias("currency"), F.col("after.balance").alias("balance"),
                      F.col("kafka_timestamp").alias("changed_at"))


CDC_SNAPSHOT_SQL = f"""
SELECT 'r' AS op, true AS before_is_null, after.account_id AS account_id, after
FROM ({CURRENT_ACCOUNTS_SQL})
"""


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial-capture envelopes (op ``r``, null ``before``) of the current accounts table.

    The source table here is the account state folded from the change log;
    :func:`tidewater.sources.snapshot.snapshot_envelopes` does the same for a
    partitioned JDBC read of a live database table.
    """
    from tidewater.sources.snapshot import snapshot_envelopes

    cur = current_accounts(spark, data_dir)
    table = cur.select("after.*")
    env = snapshot_envelopes(table)
    return env.select("op", F.col("before").isNull().alias("before_is_null"),
                      F.col("after.account_id").alias("account_id"), "after")


def mapping_current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active permit-to-commodity mapping rules keyed by the numeric value of their id.

    The same id sent under different scales is one key, so the key is the
    exact decimal text with trailing fractional zeros removed.
    """
    changes = read_table(spark, data_dir, MAPPING_CHANGES)
    img = F.when(F.col("after").isNotNull(), F.col("after.LPCO_MPNG_ID")).otherwise(F.col("before.LPCO_MPNG_ID"))
    keyed = changes.withColumn("_mpng", normalized_number(vsd_text(img))).where(F.col("_mpng").isNotNull())
    payload = F.struct(F.col("kafka_offset").alias("change_offset"), F.col("after").alias("after"))
    latest = keyed.groupBy("_mpng").agg(F.max_by(payload, "kafka_offset").alias("_m"))
    live = latest.where(F.col("_m.after").isNotNull()
                        & (F.col("_m.after.USE_YN") == "Y") & (F.col("_m.after.DEL_YN") == "N"))
    return live.select(
        F.col("_mpng").alias("mpng_id"), F.col("_m.after.LPCO_CD").alias("lpco_cd"),
        F.col("_m.after.CMDT_HS_CD").alias("cmdt_hs_cd"), F.col("_m.after.VALD_STRT_DT").alias("vald_strt_dt"),
        F.col("_m.after.VALD_END_DT").alias("vald_end_dt"), vsd_text(F.col("_m.after.SORT_ORD")).alias("sort_ord"),
        F.col("_m.change_offset").alias("change_offset"))


PERMIT_HISTORY_INTERVALS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) *,
         CASE WHEN after IS NOT NULL THEN after ELSE before END AS _img
  FROM {PERMIT_CHANGES}),
o AS (
  SELECT _img.LPCO_NO AS lpco_no, _img.LPCO_SN AS lpco_sn, after, kafka_offset, kafka_timestamp,
         lead(kafka_timestamp) OVER (PARTITION BY _img.LPCO_NO, _img.LPCO_SN ORDER BY kafka_offset) AS next_ts,
         count(after) OVER (PARTITION BY _img.LPCO_NO, _img.LPCO_SN ORDER BY kafka_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM d)
SELECT lpco_no, lpco_sn, CAST(version AS INTEGER) AS version, kafka_timestamp AS valid_from,
       next_ts AS valid_to, next_ts IS NULL AS is_current, after.DEL_YN AS del_yn,
       after.LPCO_CD AS lpco_cd, after.LAST_MOD_DTTM AS last_mod_dttm
FROM o WHERE after IS NOT NULL
"""


def permit_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing dimension (type 2) of permits: one validity interval per version."""
    return history_intervals(read_table(spark, data_dir, PERMIT_CHANGES), PERMIT_KEY,
                             ["DEL_YN", "LPCO_CD", "LAST_MOD_DTTM"])


ACCOUNT_HISTORY_INTERVALS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) *,
         CASE WHEN after IS NOT NULL THEN after ELSE before END AS _img
  FROM {ACCOUNT_CHANGES}),
o AS (
  SELECT _img.account_id AS account_id, after, kafka_timestamp,
         lead(kafka_timestamp) OVER (PARTITION BY _img.account_id ORDER BY kafka_offset) AS next_ts,
         count(after) OVER (PARTITION BY _img.account_id ORDER BY kafka_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM d)
SELECT account_id, CAST(version AS INTEGER) AS version, kafka_timestamp AS valid_from, next_ts AS valid_to,
       next_ts IS NULL AS is_current, after.status AS status, after.account_type AS account_type,
       after.branch_id AS branch_id, after.balance AS balance
FROM o WHERE after IS NOT NULL
"""


def account_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of accounts: status, type, branch and balance per validity interval.

    Answers "what did this account look like at time t" for any t with one
    range predicate, and shows how often accounts change status or branch.
    """
    return history_intervals(read_table(spark, data_dir, ACCOUNT_CHANGES), ACCOUNT_KEY,
                             ["status", "account_type", "branch_id", "balance"])
