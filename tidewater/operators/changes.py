"""Operators over change envelopes.

A change envelope carries ``before`` and ``after`` row images, the ``op``
(``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete) and capture
metadata. Silver tables are an append-only history of ``after`` images;
current-state tables keep the latest change per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.routing import anchored

SILVER_TABLE_COLUMN = "__iceberg_table"


def extract_after(df: DataFrame, image: str = "after") -> Column:
    """The new row image, looking through an optional ``payload`` wrapper.

    When the frame has a ``payload`` struct, a non-null payload replaces the
    root even if its own image is null; otherwise the root image is used.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    root = F.col(image) if image in fields else F.lit(None)
    payload = fields.get("payload")
    if isinstance(payload, T.StructType) and image in payload.fieldNames():
        return F.when(F.col("payload").isNotNull(), F.col(f"payload.{image}")).otherwise(root)
    return root


def drop_deletes(df: DataFrame, image: str = "after") -> DataFrame:
    """Keep records that carry a new image: deletes and tombstones vanish."""
    return df.where(F.col(image).isNotNull())


def image_fields(df: DataFrame, image: str = "after") -> list[T.StructField]:
    return list(df.schema[image].dataType.fields)


def silver_project(df: DataFrame, table_id: str | Column, image: str = "after",
                   keep: list[str] | None = None) -> DataFrame:
    """Flat silver rows: the routing column first, then every image field lower-cased.

    Types, values and field metadata are unchanged; only top-level names are
    lower-cased. ``keep`` columns (such as the message key) come first.
    """
    tid = F.lit(table_id) if isinstance(table_id, str) else table_id
    cols = [F.col(k) for k in (keep or [])] + [tid.alias(SILVER_TABLE_COLUMN)]
    for f in image_fields(df, image):
        cols.append(F.col(image)[f.name].alias(f.name.lower(), metadata=f.metadata))
    return df.select(*cols)


def to_silver(df: DataFrame, table_id: str | Column, image: str = "after",
              keep: list[str] | None = None) -> DataFrame:
    """Bronze envelopes to silver rows: drop records without an image, then project."""
    return silver_project(drop_deletes(df, image), table_id, image, keep)


# Include lists of the two capture sources. The Oracle entry takes
# ESW.TB_CB_LPCO and every ESW.TB_CB_LPCO_* except exactly TB_CB_LPCO_CMDT,
# optionally under the ESWTEST container; the Postgres entry lists the five
# banking tables of schema nbe_mock.
ORACLE_TABLE_INCLUDE = r"(ESWTEST\.)?ESW\.TB_CB_LPCO($|_(?!CMDT$).*)"
POSTGRES_SCHEMA_INCLUDE = "nbe_mock"
POSTGRES_TABLE_INCLUDE = ("nbe_mock.accounts", "nbe_mock.transactions", "nbe_mock.customers",
                          "nbe_mock.branches", "nbe_mock.banks")


def captured(connector="source_connector", schema="source_schema", table="source_table") -> Column:
    """True for changes the capture include lists keep; whole-name, case-sensitive."""
    name = F.concat(F.col(schema), F.lit("."), F.col(table))
    oracle = (F.col(connector) == "oracle") & name.rlike(anchored(ORACLE_TABLE_INCLUDE))
    postgres = ((F.col(connector) == "postgresql") & (F.col(schema) == POSTGRES_SCHEMA_INCLUDE)
                & name.isin(*POSTGRES_TABLE_INCLUDE))
    return F.coalesce(oracle | postgres, F.lit(False))


def change_key(fields: list[str] | tuple[str, ...]) -> Column:
    """Row key of a change: from ``after``, or from ``before`` when ``after`` is null."""
    after = F.struct(*[F.col("after")[f].alias(f) for f in fields])
    before = F.struct(*[F.col("before")[f].alias(f) for f in fields])
    return F.when(F.col("after").isNotNull(), after).otherwise(before)


def dedupe_messages(df: DataFrame, id_cols=("topic", "kafka_partition", "kafka_offset")) -> DataFrame:
    """One row per broker message; repeated at-least-once deliveries are identical copies."""
    return df.dropDuplicates(list(id_cols))


def latest_per_key(df: DataFrame, key_fields, carry: list[str] | None = None,
                   order_col: str = "kafka_offset", live_only: bool = True,
                   drop_null_keys: bool = False, image_fields: list[str] | None = None) -> DataFrame:
    """Latest change per row key, by the highest log offset.

    Returns one row per key with the key fields, ``after`` of the winning
    change and ``change_offset``, plus any ``carry`` columns of that change.
    With ``live_only`` keys whose latest change is a delete are dropped; with
    ``drop_null_keys`` changes whose key has a null field are ignored. With
    ``image_fields`` only those fields of ``after`` travel through the
    shuffle (a struct built in the aggregate is not pruned by the optimizer).

    The merge is a ``max_by`` aggregate, so Spark combines partially before
    the shuffle: a hot key reaches the final aggregate as one row per map
    task, never as its whole change history. Repeated deliveries share an
    offset and are identical, so whichever copy wins gives the same row.
    """
    carry = list(carry or [])
    key = change_key(key_fields)
    after = F.col("after")
    if image_fields is not None:
        after = F.when(after.isNotNull(), F.struct(*[after[f].alias(f) for f in image_fields]))
    payload = F.struct(F.col(order_col).alias("change_offset"), F.col("after").alias("after"),
                       *[F.col(c) for c in carry])
    keyed = df.select(key.alias("_k"), F.col(order_col), after.alias("after"), *carry)
    if drop_null_keys:
        for f in key_fields:
            keyed = keyed.where(F.col("_k")[f].isNotNull())
    latest = keyed.groupBy("_k").agg(F.max_by(payload, F.col(order_col)).alias("_m"))
    out = latest.select(*[F.col("_k")[f].alias(f) for f in key_fields],
                        F.col("_m.after").alias("after"), F.col("_m.change_offset").alias("change_offset"),
                        *[F.col("_m")[c].alias(c) for c in carry])
    if live_only:
        out = out.where(F.col("after").isNotNull())
    return out


def flatten_image(df: DataFrame, fields: list[str] | None = None, image: str = "after",
                  lower: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Select image fields as top-level columns (lower-cased names), plus ``keep`` columns."""
    names = fields or [f.name for f in df.schema[image].dataType.fields]
    cols = [F.col(image)[n].alias(n.lower() if lower else n) for n in names]
    return df.select(*cols, *[F.col(k) for k in (keep or [])])


def select_image(df: DataFrame, image: str = "after") -> DataFrame:
    """The chosen part of each envelope: ``after``, ``before`` or the whole ``envelope``.

    Rows whose chosen image is null are kept, so a dump shows deletes too.
    """
    if image == "envelope":
        return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("envelope"))
    if image not in ("after", "before"):
        raise ValueError(f"unknown image {image!r}")
    return df.select(F.col(image))


def history_intervals(df: DataFrame, key_fields: list[str], image_fields: list[str],
                      offset_bucket: int = 1 << 16) -> DataFrame:
    """Type-2 history: one validity interval per version of each key.

    Repeated deliveries count once. Along each key's changes in offset order,
    every change with a new image opens a version (numbered from 1); it is
    valid from its broker time until the key's next change of any kind (null
    while current); a delete closes the open version and opens none. Version
    numbers and next-change times come from blocked scans over offset
    ranges, so a hot key's history is split across tasks.

    Returns the lower-cased key fields, ``version``, ``valid_from``,
    ``valid_to``, ``is_current`` and the lower-cased ``image_fields``.
    """
    from tidewater.operators.scans import blocked_scans

    image = F.when(F.col("after").isNotNull(), F.struct(*[F.col("after")[f].alias(f) for f in image_fields]))
    keys = [k.lower() for k in key_fields]
    keyed = (df.select(change_key(key_fields).alias("_k"), "kafka_partition", "kafka_offset", "kafka_timestamp",
                       image.alias("after"))
             .dropDuplicates(["kafka_partition", "kafka_offset"])
             .select(*[F.col("_k")[k].alias(k.lower()) for k in key_fields], "kafka_offset", "kafka_timestamp",
                     "after"))
    bucket = F.floor(F.col("kafka_offset") / offset_bucket)
    nxt = blocked_scans(keyed, keys, ["kafka_offset"], bucket, [
        (F.when(F.col("after").isNotNull(), F.lit(1)).otherwise(F.lit(0)), "sum", "version", "through"),
        (F.struct("kafka_offset", "kafka_timestamp"), "min", "_next", "following")])
    return nxt.where(F.col("after").isNotNull()).select(
        *keys, F.col("version").cast("int").alias("version"),
        F.col("kafka_timestamp").alias("valid_from"), F.col("_next.kafka_timestamp").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        *[F.col("after")[f].alias(f.lower()) for f in image_fields])
