"""Bronze JSON customer change files: clean table, current state, shared emails, schema discovery.

Lines are parsed once into a VARIANT in the JVM; invalid JSON parses to null.
A wrapped line holds the envelope under ``payload`` (next to ``schema``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.conversions import json_document, micros_to_timestamp, norm_code
from tidewater.plans.current_state import CURRENT_ACCOUNTS_SQL, CURRENT_TXNS_SQL, current_accounts, current_txns
from tidewater.session import cut_lineage, new_run_dir
from tidewater.sinks.tables import Lakehouse
from tidewater.sources.tables import CUSTOMER_BRONZE, read_table

log = logging.getLogger(__name__)

# Order of operations at equal change time: snapshot read, insert, update, delete.
OP_ORDER = {"r": 0, "c": 1, "u": 2, "d": 3}


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines with ``doc``, the line as a VARIANT (null when not valid JSON)."""
    return read_table(spark, data_dir, CUSTOMER_BRONZE).select("path", "line",
                                                               json_document("line").alias("doc"))


def _get(v: Column | str, path: str, type_: str) -> Column:
    return F.try_variant_get(F.col(v) if isinstance(v, str) else v, path, type_)


# ---------------------------------------------------------------- clean customers

def clean_customers(lines: DataFrame) -> DataFrame:
    """Rows of lines whose top-level ``after.id`` is set: id as text, name, email, change time."""
    return lines.select(
        _get("doc", "$.after.id", "string").alias("id"),
        _get("doc", "$.after.name", "string").alias("name"),
        _get("doc", "$.after.email", "string").alias("email"),
        F.timestamp_millis(_get("doc", "$.ts_ms", "bigint")).alias("updated_at"),
    ).where(F.col("id").isNotNull())


CLEAN_BRONZE_CUSTOMERS_SQL = f"""
SELECT json_extract_string(doc, '$.after.id') AS id, json_extract_string(doc, '$.after.name') AS name,
       json_extract_string(doc, '$.after.email') AS email,
       make_timestamp(CAST(json_extract(doc, '$.ts_ms') AS BIGINT) * 1000) AS updated_at
FROM (SELECT CAST(line AS JSON) AS doc FROM {CUSTOMER_BRONZE} WHERE json_valid(line))
WHERE json_extract_string(doc, '$.after.id') IS NOT NULL
"""


CUSTOMERS_TABLE = "crm.customers"


def clean_bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze JSON customer lines into the clean ``crm.customers`` table; rows written counted.

    No deduplication: repeated lines and ids stay. The number of rows
    written is observed during the write itself instead of a second scan.
    """
    return _written_customers(spark, data_dir).read(CUSTOMERS_TABLE)


def _written_customers(spark: SparkSession, data_dir: str) -> Lakehouse:
    from pyspark.sql import Observation

    rows = clean_customers(parsed_lines(spark, data_dir))
    lake = Lakehouse(spark, new_run_dir(spark, "clean-customers") + "/lakehouse")
    written = Observation("rows_written")
    lake.commit(rows.observe(written, F.count(F.lit(1)).alias("rows")), CUSTOMERS_TABLE, "batch-00000000")
    log.info("%s rows written: %d", CUSTOMERS_TABLE, written.get["rows"])
    return lake


# ---------------------------------------------------------------- erasure

ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH l AS (SELECT CAST(line AS JSON) AS doc FROM {CUSTOMER_BRONZE} WHERE json_valid(line)),
     e AS (SELECT CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN json_extract(doc, '$.payload') ELSE doc END AS env FROM l),
     d AS (SELECT CASE WHEN coalesce(json_type(env, '$.after'), 'NULL') <> 'NULL' THEN json_extract_string(env, '$.after.id')
                       ELSE json_extract_string(env, '$.before.id') END AS id,
                  make_timestamp(CAST(json_extract(env, '$.ts_ms') AS BIGINT) * 1000) AS at
           FROM e WHERE json_extract_string(env, '$.op') = 'd')
SELECT * FROM ({CLEAN_BRONZE_CUSTOMERS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.id = c.id AND coalesce(d.at >= c.updated_at, true))
"""


def deleted_customers(lines: DataFrame) -> DataFrame:
    """Ids that the source has deleted, each with the time of its last delete; null if one has no time."""
    env = envelopes(lines).where(_get("env", "$.op", "string") == "d")
    kept = _get("env", "$.after.id", "string")
    has_after = _get("env", "$.after", "map<string,variant>").isNotNull()
    time = F.timestamp_millis(_get("env", "$.ts_ms", "bigint"))
    return (env.select(F.when(has_after, kept).otherwise(_get("env", "$.before.id", "string")).alias("id"), time.alias("at"))
            .where("id is not null").groupBy("id")
            .agg(F.when(F.count_if(F.col("at").isNull()) == 0, F.max("at")).alias("deleted_at")))


def erase_customers(lake: Lakehouse, deleted: DataFrame) -> int:
    """Rewrite the customers table without the rows that a later delete of their id covers; returns their number.

    Rows newer than every delete stay, as when a customer returns; where a
    time is missing, the row goes. Erased ids and their numbers of rows go to
    ``crm.erasures``, without names or emails.
    """
    rows = lake.read(CUSTOMERS_TABLE).join(deleted.withColumn("deleted", F.lit(True)), "id", "left")
    gone = F.coalesce("deleted", F.lit(False)) & F.coalesce(F.col("deleted_at") >= F.col("updated_at"), F.lit(True))
    erased = rows.where(gone).groupBy("id").agg(F.count("*").alias("rows"), F.current_timestamp().alias("erased_at"))
    counts = erased.agg(F.count("*").alias("ids"), F.sum("rows").alias("rows")).first()
    if not counts["ids"]:
        return 0
    lake.commit(erased, "crm.erasures", f"erasure-{uuid.uuid4().hex}")
    files = lake.file_sizes(CUSTOMERS_TABLE).count()
    lake.rewrite(CUSTOMERS_TABLE, rows.where(~gone).repartition(files), erase=True)
    log.info("%s: erased %d rows of %d ids", CUSTOMERS_TABLE, counts["rows"], counts["ids"])
    return counts["rows"]


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customers table after erasing customers whom the source has deleted."""
    lake = _written_customers(spark, data_dir)
    erase_customers(lake, deleted_customers(parsed_lines(spark, data_dir)))
    return lake.read(CUSTOMERS_TABLE)


# ---------------------------------------------------------------- current customers

def envelopes(lines: DataFrame) -> DataFrame:
    """The change envelope of each valid line: ``payload`` when it holds an object, else the document."""
    payload = _get("doc", "$.payload", "variant")
    is_obj = F.try_variant_get(payload, "$", "map<string,variant>").isNotNull()
    env = F.when(is_obj, payload).otherwise(F.col("doc"))
    return lines.where(F.col("doc").isNotNull()).select(env.alias("env"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers folded from bronze lines, ordered by change time then operation."""
    env = envelopes(parsed_lines(spark, data_dir))
    after_id = _get("env", "$.after.id", "bigint")
    has_after = F.try_variant_get(F.col("env"), "$.after", "map<string,variant>").isNotNull()
    key = F.when(has_after, after_id).otherwise(_get("env", "$.before.id", "bigint"))
    op = _get("env", "$.op", "string")
    op_rank = F.create_map(*[x for k, v in OP_ORDER.items() for x in (F.lit(k), F.lit(v))])[op]
    rows = env.select(key.alias("id"), _get("env", "$.ts_ms", "bigint").alias("ts_ms"), op.alias("op"),
                      op_rank.alias("op_rank"), _get("env", "$.after.name", "string").alias("name"),
                      _get("env", "$.after.email", "string").alias("email")).where(F.col("id").isNotNull())
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct("op", "name", "email", "ts_ms"), F.struct("ts_ms", "op_rank")).alias("_m"))
    return latest.where(~F.col("_m.op").eqNullSafe("d")).select(
        "id", F.col("_m.name").alias("name"), F.col("_m.email").alias("email"),
        F.timestamp_millis("_m.ts_ms").alias("updated_at"))


CURRENT_CUSTOMERS_SQL = f"""
WITH d AS (SELECT CAST(line AS JSON) AS doc FROM {CUSTOMER_BRONZE} WHERE json_valid(line)),
     e AS (SELECT CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN json_extract(doc, '$.payload')
                       ELSE doc END AS env FROM d),
     k AS (SELECT CASE WHEN json_type(env, '$.after') = 'OBJECT'
                       THEN CAST(json_extract(env, '$.after.id') AS BIGINT)
                       ELSE CAST(json_extract(env, '$.before.id') AS BIGINT) END AS id,
                  CAST(json_extract(env, '$.ts_ms') AS BIGINT) AS ts_ms,
                  json_extract_string(env, '$.op') AS op,
                  json_extract_string(env, '$.after.name') AS name,
                  json_extract_string(env, '$.after.email') AS email FROM e),
     r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC NULLS LAST,
                  CASE op WHEN 'r' THEN 0 WHEN 'c' THEN 1 WHEN 'u' THEN 2 WHEN 'd' THEN 3 END DESC NULLS LAST) AS rn
           FROM k WHERE id IS NOT NULL)
SELECT id, name, email, make_timestamp(ts_ms * 1000) AS updated_at FROM r
WHERE rn = 1 AND op IS DISTINCT FROM 'd'
"""

CUSTOMER_SHARED_EMAILS_SQL = f"""
SELECT lower(trim(email)) AS email_norm, count(*) AS customers, min(id) AS min_id
FROM ({CURRENT_CUSTOMERS_SQL})
WHERE email IS NOT NULL AND lower(trim(email)) <> '' GROUP BY 1 HAVING count(*) >= 2
"""


def customer_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customers table: one row per key whose last change is not a delete."""
    return current_customers(spark, data_dir)


def customer_shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses held by two or more current customers, ignoring case and surrounding blanks."""
    cur = current_customers(spark, data_dir).withColumn("email_norm", F.lower(F.trim("email")))
    cur = cur.where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    return cur.groupBy("email_norm").agg(F.count(F.lit(1)).alias("customers"), F.min("id").alias("min_id")) \
        .where(F.col("customers") >= 2)


# ---------------------------------------------------------------- customer_profile

CUSTOMER_PROFILE_SQL = f"""
WITH t AS (SELECT after.account_id AS account_id, count(*) AS n, sum(after.amount_etb) AS etb, max(after.txn_date) AS last
           FROM ({CURRENT_TXNS_SQL}) WHERE upper(trim(after.status)) = 'POSTED' GROUP BY 1),
     a AS (SELECT after.customer_id AS id, upper(trim(after.currency)) AS currency, coalesce(after.balance, 0) AS balance,
                  n, etb, last
           FROM ({CURRENT_ACCOUNTS_SQL}) LEFT JOIN t ON t.account_id = after.account_id),
     b AS (SELECT id, list({{'currency': currency, 'balance': balance}} ORDER BY currency) AS balances
           FROM (SELECT id, currency, CAST(sum(balance) AS DECIMAL(28, 2)) AS balance FROM a
                 WHERE currency IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
     p AS (SELECT id, count(*) AS accounts, sum(n) AS posted_txns, sum(etb) AS etb, max(last) AS last FROM a GROUP BY 1)
SELECT c.id, c.name, c.email, coalesce(p.accounts, 0) AS accounts, coalesce(b.balances, []) AS balances,
       CAST(coalesce(p.posted_txns, 0) AS BIGINT) AS posted_txns, CAST(coalesce(p.etb, 0) AS DECIMAL(28, 2)) AS turnover_etb,
       make_timestamp(p.last) AS last_txn_time
FROM ({CURRENT_CUSTOMERS_SQL}) c LEFT JOIN p USING (id) LEFT JOIN b USING (id)
"""


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per current customer: accounts, balances per currency, and posted turnover in birr.

    Transactions are summed per account and accounts per customer and currency
    before each join, so a busy account is one row when it is joined. Codes are
    compared without case and outer blanks; accounts without a currency count,
    but have no balance entry.
    """
    money = "decimal(28,2)"
    posted = current_txns(spark, data_dir, ["account_id", "status", "amount_etb", "txn_date"]).where(
        norm_code("after.status") == "POSTED")
    turnover = posted.groupBy(F.col("after.account_id").alias("account_id")).agg(
        F.count("*").alias("txns"), F.sum("after.amount_etb").alias("etb"), F.max("after.txn_date").alias("last"))
    accounts = current_accounts(spark, data_dir, ["customer_id", "currency", "balance"]).select(
        "account_id", F.col("after.customer_id").alias("id"), norm_code("after.currency").alias("currency"),
        F.coalesce("after.balance", F.lit(0)).alias("balance"))
    by_currency = accounts.join(turnover, "account_id", "left").groupBy("id", "currency").agg(
        F.count("*").alias("accounts"), F.sum("balance").cast(money).alias("balance"), F.sum("txns").alias("txns"),
        F.sum("etb").alias("etb"), F.max("last").alias("last"))
    entry = F.when(F.col("currency").isNotNull(), F.struct("currency", "balance"))
    profile = by_currency.groupBy("id").agg(
        F.sum("accounts").alias("accounts"), F.array_sort(F.collect_list(entry)).alias("balances"),
        F.sum("txns").alias("txns"), F.sum("etb").alias("etb"), F.max("last").alias("last"))
    none = F.lit(0)
    return current_customers(spark, data_dir).join(profile, "id", "left").select(
        "id", "name", "email", F.coalesce("accounts", none).alias("accounts"),
        F.coalesce("balances", F.array().cast(f"array<struct<currency:string,balance:{money}>>")).alias("balances"),
        F.coalesce("txns", none).alias("posted_txns"), F.coalesce("etb", none).cast(money).alias("turnover_etb"),
        micros_to_timestamp("last").alias("last_txn_time"))


# ---------------------------------------------------------------- schema discovery

def _json_type(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean").when(s == "VOID", "null")
            .otherwise("number"))


def bronze_json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member path of the bronze JSON documents, its JSON types and how many lines hold it.

    Objects are walked one level per round (arrays are not descended); each
    round is a distributed explode of the previous round's objects,
    checkpointed to the shared folder, and the walk ends when no objects
    remain. Invalid lines are counted under the
    path ``<invalid>`` with no types.
    """
    lines = parsed_lines(spark, data_dir).withColumn("number", F.monotonically_increasing_id())
    members = []
    level = lines.where(F.col("doc").isNotNull()).select("number", F.lit(None).cast("string").alias("path"),
                                                         F.col("doc").alias("v"))
    while True:
        kids = level.select("number", "path", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("k", "c"))
        kids = kids.select("number", F.when(F.col("path").isNull(), F.col("k"))
                           .otherwise(F.concat(F.col("path"), F.lit("."), F.col("k"))).alias("path"),
                           F.col("c").alias("v"), _json_type(F.col("c")).alias("type"))
        kids = cut_lineage(spark, kids)
        if kids.limit(1).count() == 0:
            break
        members.append(kids.select("number", "path", "type"))
        level = kids.where(F.col("type") == "object").select("number", "path", "v")
    invalid = lines.where(F.col("doc").isNull()).groupBy(F.lit("<invalid>").alias("path")).agg(
        F.array().cast("array<string>").alias("types"), F.count(F.lit(1)).alias("lines"))
    if not members:
        return invalid
    found = members[0]
    for m in members[1:]:
        found = found.unionByName(m)
    # A dotted member name and a nested member can give one line the same path twice.
    per_line = found.groupBy("path", "number").agg(F.collect_set("type").alias("types"))
    per_path = per_line.groupBy("path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.count(F.lit(1)).alias("lines"))
    return per_path.unionByName(invalid)
