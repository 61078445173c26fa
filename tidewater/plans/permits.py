"""Permit-system reports: live permits, commodity lines, amendments, cancellations, audit.

Dates the source keeps as ``yyyyMMdd`` text are parsed only here, for
reporting; text that is not a valid date groups as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.conversions import (is_micro_timestamp_field, micros_iso_text, micros_to_timestamp,
                                             norm_code, yyyymmdd_to_date)
from tidewater.functions.decimals import decimals_as_text
from tidewater.functions.decimals import json_key_decimals as json_key_decimals_col
from tidewater.operators.changes import dedupe_messages, flatten_image
from tidewater.operators.graph import connected_components
from tidewater.plans.current_state import (CURRENT_COMMODITIES_SQL, CURRENT_PERMITS_SQL, current_commodities,
                                           current_permits)
from tidewater.plans.messages import decode_comment_frames
from tidewater.session import cut_lineage
from tidewater.sources.tables import (ACCOUNT_CHANGES, COMMODITY_CHANGES, MAPPING_CHANGES, PERMIT_CHANGES,
                                      TXN_CHANGES, read_table)

LIVE_LINES_SQL = f"SELECT * FROM ({CURRENT_COMMODITIES_SQL}) WHERE coalesce(upper(trim(after.DEL_YN)), '') <> 'Y'"


LINE_FIELDS = ["LPCO_NO", "LPCO_SN", "UM_TP_CD", "APV_UNIT_VAL", "RJCT_UNIT_VAL", "RTENT_UNIT_VAL", "DEL_YN"]


def live_commodity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current commodity lines that are not soft-deleted (a null flag is not deleted)."""
    cur = current_commodities(spark, data_dir, LINE_FIELDS)
    return cur.where(F.coalesce(norm_code("after.DEL_YN"), F.lit("")) != "Y")


def _distinct_messages(spark, data_dir, table, where=None, cols=None):
    """One row per message of a change table, filtered and narrowed before the dedupe shuffle.

    Repeated deliveries are identical copies, so filtering and projecting
    first gives the same rows while shuffling only what the report reads.
    """
    df = read_table(spark, data_dir, table)
    if where is not None:
        df = df.where(where)
    if cols is not None:
        df = df.select("kafka_partition", "kafka_offset", *cols)
    return dedupe_messages(df, ("kafka_partition", "kafka_offset"))


# ---------------------------------------------------------------- commodity_lines_per_permit

COMMODITY_LINES_PER_PERMIT_SQL = f"""
WITH l AS (SELECT after.LPCO_NO AS lpco_no, after.LPCO_SN AS lpco_sn, count(*) AS lines,
                  CAST(sum(after.APV_UNIT_VAL) AS DECIMAL(28, 10)) AS apv_total
           FROM ({LIVE_LINES_SQL}) GROUP BY ALL)
SELECT p.after.LPCO_NO AS lpco_no, p.after.LPCO_SN AS lpco_sn, coalesce(l.lines, 0) AS lines, l.apv_total
FROM ({CURRENT_PERMITS_SQL}) p
LEFT JOIN l ON l.lpco_no = p.after.LPCO_NO AND l.lpco_sn = p.after.LPCO_SN
"""


def commodity_lines_per_permit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live permit, its live commodity lines and their total approved unit value.

    Lines are aggregated per permit before the join, so the join sees one
    row per permit on each side.
    """
    lines = live_commodity_lines(spark, data_dir).groupBy(
        F.col("after.LPCO_NO").alias("lpco_no"), F.col("after.LPCO_SN").alias("lpco_sn")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("after.APV_UNIT_VAL").cast("decimal(28,10)").alias("apv_total"))
    permits = current_permits(spark, data_dir, ["LPCO_NO"]).select(F.col("LPCO_NO").alias("lpco_no"),
                                                     F.col("LPCO_SN").alias("lpco_sn"))
    return permits.join(lines, ["lpco_no", "lpco_sn"], "left").select(
        "lpco_no", "lpco_sn", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "apv_total")


# ---------------------------------------------------------------- orphan_references

ORPHAN_REFERENCES_SQL = f"""
WITH kp AS (SELECT before.LPCO_NO AS n, before.LPCO_SN AS s FROM {PERMIT_CHANGES} WHERE before IS NOT NULL
            UNION SELECT after.LPCO_NO, after.LPCO_SN FROM {PERMIT_CHANGES} WHERE after IS NOT NULL),
     ka AS (SELECT before.account_id AS id FROM {ACCOUNT_CHANGES} WHERE before IS NOT NULL
            UNION SELECT after.account_id FROM {ACCOUNT_CHANGES} WHERE after IS NOT NULL),
     c AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) after.LPCO_NO AS n, after.LPCO_SN AS s
           FROM {COMMODITY_CHANGES} WHERE after IS NOT NULL),
     t AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) after.account_id AS id
           FROM {TXN_CHANGES} WHERE after IS NOT NULL)
SELECT 'permit' AS kind, n || '|' || CAST(s AS VARCHAR) AS ref, count(*) AS refs FROM c
WHERE n IS NOT NULL AND s IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM kp WHERE kp.n = c.n AND kp.s = c.s) GROUP BY ALL
UNION ALL
SELECT 'account', CAST(id AS VARCHAR), count(*) FROM t
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ka WHERE ka.id = t.id) GROUP BY ALL
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to parents that never appear in any image of the parent's change log.

    References are counted before they are looked up, so a parent that most
    rows name takes part in the join as one row.
    """
    pc = read_table(spark, data_dir, PERMIT_CHANGES)
    images = F.array(
        F.when(F.col("before").isNotNull(), F.struct(F.col("before.LPCO_NO").alias("n"),
                                                     F.col("before.LPCO_SN").alias("s"))),
        F.when(F.col("after").isNotNull(), F.struct(F.col("after.LPCO_NO").alias("n"),
                                                    F.col("after.LPCO_SN").alias("s"))))
    known_p = (pc.select(F.explode(images).alias("k")).where(F.col("k").isNotNull())
               .select("k.n", "k.s").distinct())
    lines = (_distinct_messages(spark, data_dir, COMMODITY_CHANGES, F.col("after").isNotNull(),
                                [F.col("after.LPCO_NO").alias("n"), F.col("after.LPCO_SN").alias("s")])
             .select("n", "s")
             .where(F.col("n").isNotNull() & F.col("s").isNotNull()))
    permit_orphans = (lines.groupBy("n", "s").agg(F.count(F.lit(1)).alias("refs"))
                      .join(known_p, ["n", "s"], "left_anti")
                      .select(F.lit("permit").alias("kind"),
                              F.concat(F.col("n"), F.lit("|"), F.col("s").cast("string")).alias("ref"), "refs"))
    ac = read_table(spark, data_dir, ACCOUNT_CHANGES)
    known_a = ac.select(F.explode(F.array(F.col("before.account_id"), F.col("after.account_id"))).alias("id")) \
        .where(F.col("id").isNotNull()).distinct()
    txns = (_distinct_messages(spark, data_dir, TXN_CHANGES, F.col("after").isNotNull(),
                               [F.col("after.account_id").alias("id")])
            .select("id").where(F.col("id").isNotNull()))
    account_orphans = (txns.groupBy("id").agg(F.count(F.lit(1)).alias("refs")).join(known_a, "id", "left_anti")
                       .select(F.lit("account").alias("kind"), F.col("id").cast("string").alias("ref"), "refs"))
    return permit_orphans.unionByName(account_orphans)


# ---------------------------------------------------------------- amendments and cancellations

PERMIT_AMENDMENT_COUNTS_SQL = f"""
SELECT after.LPCO_NO AS lpco_no, after.LPCO_SN AS lpco_sn, count(*) AS amendments,
       max(after.AMDT_DT) AS last_amdt_dt, count(DISTINCT after.AMDT_RSN_TP_CD) AS reasons
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM {PERMIT_CHANGES})
WHERE op = 'u' AND after.AMDT_DT IS NOT NULL GROUP BY ALL
"""


def permit_amendment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amendments per permit, from update images that carry an amendment date."""
    m = _distinct_messages(spark, data_dir, PERMIT_CHANGES,
                           (F.col("op") == "u") & F.col("after.AMDT_DT").isNotNull(),
                           [F.col("after.LPCO_NO").alias("lpco_no"), F.col("after.LPCO_SN").alias("lpco_sn"),
                            F.col("after.AMDT_DT").alias("amdt_dt"), F.col("after.AMDT_RSN_TP_CD").alias("rsn")])
    return m.groupBy("lpco_no", "lpco_sn").agg(
        F.count(F.lit(1)).alias("amendments"), F.max("amdt_dt").alias("last_amdt_dt"),
        F.count_distinct("rsn").alias("reasons"))


PERMIT_CANCELLATIONS_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', try_strptime(after.CNCL_DT, '%Y%m%d')) AS DATE) AS month,
       after.CNCL_RSN_TP_CD AS reason, count(*) AS cancellations,
       count(DISTINCT (after.LPCO_NO, after.LPCO_SN)) AS permits
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM {PERMIT_CHANGES})
WHERE op = 'u' AND after.CNCL_DT IS NOT NULL GROUP BY ALL
"""


def permit_cancellations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per month of the cancellation date and per reason."""
    m = _distinct_messages(spark, data_dir, PERMIT_CHANGES,
                           (F.col("op") == "u") & F.col("after.CNCL_DT").isNotNull(),
                           [F.col("after.CNCL_DT").alias("cncl_dt"), F.col("after.CNCL_RSN_TP_CD").alias("reason"),
                            F.col("after.LPCO_NO").alias("lpco_no"), F.col("after.LPCO_SN").alias("lpco_sn")])
    month = F.trunc(yyyymmdd_to_date("cncl_dt"), "month")
    return m.groupBy(month.alias("month"), "reason").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_distinct(F.struct("lpco_no", "lpco_sn")).alias("permits"))


# ---------------------------------------------------------------- issue and audit reports

PERMITS_ISSUED_DAILY_SQL = f"""
SELECT CAST(try_strptime(after.LPCO_ISSU_DT, '%Y%m%d') AS DATE) AS issue_date, after.LPCO_CD AS lpco_cd,
       count(*) AS permits
FROM ({CURRENT_PERMITS_SQL}) GROUP BY ALL
"""


def permits_issued_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live permits per issue date and permit type."""
    cur = current_permits(spark, data_dir, ["LPCO_ISSU_DT", "LPCO_CD"])
    return cur.groupBy(yyyymmdd_to_date("after.LPCO_ISSU_DT").alias("issue_date"),
                       F.col("after.LPCO_CD").alias("lpco_cd")).agg(F.count(F.lit(1)).alias("permits"))


PERMIT_CHANGES_PER_MODIFIER_SQL = f"""
SELECT after.LAST_MODFR_ID AS last_modfr_id,
       CAST(date_trunc('month', make_timestamp(after.LAST_MOD_DTTM)) AS DATE) AS month,
       count(*) AS changes, count(DISTINCT (after.LPCO_NO, after.LPCO_SN)) AS permits
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM {PERMIT_CHANGES}) WHERE after IS NOT NULL
GROUP BY ALL
"""


def permit_changes_per_modifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly changes and distinct permits per modifying user, from the image audit columns."""
    m = _distinct_messages(spark, data_dir, PERMIT_CHANGES, F.col("after").isNotNull(),
                           [F.col("after.LAST_MODFR_ID").alias("last_modfr_id"),
                            F.col("after.LAST_MOD_DTTM").alias("last_mod_dttm"),
                            F.col("after.LPCO_NO").alias("lpco_no"), F.col("after.LPCO_SN").alias("lpco_sn")])
    month = F.trunc(F.to_date(micros_to_timestamp("last_mod_dttm")), "month")
    return m.groupBy("last_modfr_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(F.struct("lpco_no", "lpco_sn")).alias("permits"))


COMMODITY_UOM_TOTALS_SQL = f"""
SELECT upper(trim(after.UM_TP_CD)) AS unit, count(*) AS lines,
       CAST(sum(after.APV_UNIT_VAL) AS DECIMAL(28, 10)) AS apv_total,
       CAST(sum(after.RJCT_UNIT_VAL) AS DECIMAL(28, 10)) AS rjct_total,
       CAST(sum(after.RTENT_UNIT_VAL) AS DECIMAL(28, 10)) AS rtent_total
FROM ({LIVE_LINES_SQL}) GROUP BY ALL
"""


def commodity_uom_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved, rejected and retained quantities of live commodity lines per unit of measure."""
    live = live_commodity_lines(spark, data_dir)
    return live.groupBy(norm_code("after.UM_TP_CD").alias("unit")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("after.APV_UNIT_VAL").cast("decimal(28,10)").alias("apv_total"),
        F.sum("after.RJCT_UNIT_VAL").cast("decimal(28,10)").alias("rjct_total"),
        F.sum("after.RTENT_UNIT_VAL").cast("decimal(28,10)").alias("rtent_total"))


# ---------------------------------------------------------------- wire renderings

MICRO_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM {PERMIT_CHANGES} WHERE after IS NOT NULL)
SELECT kafka_partition, kafka_offset,
  strftime(make_timestamp(after.FRST_RGSR_DTTM), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN after.FRST_RGSR_DTTM % 1000000 <> 0
            THEN '.' || lpad(CAST(((after.FRST_RGSR_DTTM % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
            ELSE '' END || '+00:00' AS frst_rgsr_dttm,
  strftime(make_timestamp(after.LAST_MOD_DTTM), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN after.LAST_MOD_DTTM % 1000000 <> 0
            THEN '.' || lpad(CAST(((after.LAST_MOD_DTTM % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
            ELSE '' END || '+00:00' AS last_mod_dttm
FROM d
"""


def micro_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microsecond audit timestamps of permit images (fields named ``*_DTTM``/``*_TS``) as ISO text."""
    image = read_table(spark, data_dir, PERMIT_CHANGES).schema["after"].dataType
    fields = [f.name for f in image.fields if is_micro_timestamp_field(f.name, f.dataType)]
    m = _distinct_messages(spark, data_dir, PERMIT_CHANGES, F.col("after").isNotNull(),
                           [F.col("after")[f].alias(f) for f in fields])
    return m.select("kafka_partition", "kafka_offset", *[micros_iso_text(f).alias(f.lower()) for f in fields])


def variable_scale_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping table's variable-scale decimal columns as exact decimal text."""
    m = _distinct_messages(spark, data_dir, MAPPING_CHANGES, F.col("after").isNotNull(),
                           [F.col("after.LPCO_MPNG_ID").alias("lpco_mpng_id"), F.col("after.SORT_ORD").alias("sort_ord")])
    return decimals_as_text(m)


def json_key_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping table's JSON message keys with variable-scale decimals decoded."""
    m = _distinct_messages(spark, data_dir, MAPPING_CHANGES, cols=["msg_key"])
    return m.select("kafka_partition", "kafka_offset", json_key_decimals_col("msg_key").alias("key_json"))


# ---------------------------------------------------------------- permit_dossier

def permit_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current permit with its commodity lines and its application's review comments.

    Of several versions of a comment the last modified counts. Soft-deleted
    lines and comments are left out, soft-deleted permits are not. Lists are in
    the order of their serial numbers, and empty where there is nothing.
    """
    permit = ["LPCO_CD", "APFM_REFNO", "APFM_REFNO_SN", "DEL_YN"]
    permits = flatten_image(current_permits(spark, data_dir, permit), permit, keep=["LPCO_NO", "LPCO_SN"]).select(
        F.col("LPCO_NO").alias("lpco_no"), F.col("LPCO_SN").alias("lpco_sn"), *[c.lower() for c in permit]).where(
            "lpco_no is not null and lpco_sn is not null")
    line = F.struct(F.col("LPCO_CMDT_SN").alias("lpco_cmdt_sn"), F.col("after.UM_TP_CD").alias("um_tp_cd"),
                    F.col("after.APV_UNIT_VAL").alias("apv_unit_val"))
    lines = live_commodity_lines(spark, data_dir).groupBy(
        F.col("after.LPCO_NO").alias("lpco_no"), F.col("after.LPCO_SN").alias("lpco_sn")).agg(
            F.array_sort(F.collect_list(line)).alias("lines"))
    application = ["apfm_refno", "apfm_refno_sn"]
    comments = (decode_comment_frames(spark, data_dir).where("record is not null")
                .groupBy(*[F.col("record")[c].alias(c) for c in (*application, "cmnt_sn")])
                .agg(F.max_by(F.struct("record.cmnt_tp_cd", "record.adstt_cn", "record.del_yn"),
                              F.struct("record.last_mod_dttm", "partition", "offset")).alias("last"))
                .where(F.coalesce(norm_code("last.del_yn"), F.lit("")) != "Y").groupBy(*application)
                .agg(F.array_sort(F.collect_list(F.struct("cmnt_sn", "last.cmnt_tp_cd", "last.adstt_cn"))).alias("comments")))
    found = permits.join(lines, ["lpco_no", "lpco_sn"], "left").join(comments, application, "left")
    lists = [F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("lines", "comments")]
    return found.select("lpco_no", "lpco_sn", "lpco_cd", *application, "del_yn", *lists)


# ---------------------------------------------------------------- permit_application_components

def permit_application_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of permits linked through shared application references.

    Nodes are permit numbers and application references seen in any image of
    the permit and commodity change logs; edges are the (permit, application)
    pairs of one image. Each permit gets the smallest permit number of its
    connected component and the component's permit and application counts.
    """
    images = []
    for t in (PERMIT_CHANGES, COMMODITY_CHANGES):
        df = read_table(spark, data_dir, t)
        for img in ("before", "after"):
            images.append(df.where(F.col(img).isNotNull()).select(
                F.col(f"{img}.LPCO_NO").alias("p"), F.col(f"{img}.APFM_REFNO").alias("a")))
    pairs = images[0]
    for extra in images[1:]:
        pairs = pairs.unionByName(extra)
    pairs = cut_lineage(spark, pairs.where(F.col("p").isNotNull()).distinct())  # every round reads them twice
    permits = pairs.select("p").distinct()
    edges = pairs.where(F.col("a").isNotNull())
    labels = connected_components(spark, permits, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("permits"))
    apps = (edges.join(labels, "p").select("component", "a").distinct()
            .groupBy("component").agg(F.count(F.lit(1)).alias("applications")))
    return (labels.join(sizes, "component").join(apps, "component", "left")
            .select(F.col("p").alias("lpco_no"), "component", "permits",
                    F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications")))
