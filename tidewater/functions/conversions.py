"""Wire-type conversions as native column expressions.

Change-capture schemas tag plain integers with a meaning (days, milliseconds
or microseconds since the epoch). These helpers turn them into SQL types, and
render values the way readable dumps expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_to_date(c) -> Column:
    """Int days since 1970-01-01 to DATE."""
    return F.date_from_unix_date(_col(c))


def micros_to_timestamp(c) -> Column:
    """Long microseconds since the epoch to TIMESTAMP (UTC)."""
    return F.timestamp_micros(_col(c))


def millis_to_timestamp(c) -> Column:
    """Long milliseconds since the epoch to TIMESTAMP (UTC)."""
    return F.timestamp_millis(_col(c))


def change_time(c="ts_ms") -> Column:
    """An envelope's ``ts_ms`` (milliseconds) as a timestamp."""
    return millis_to_timestamp(c)


def timestamp_to_millis(c) -> Column:
    return F.unix_millis(_col(c))


def timestamp_to_micros(c) -> Column:
    return F.unix_micros(_col(c))


def micros_iso_text(c) -> Column:
    """Microseconds since the epoch as ISO-8601 UTC text.

    ``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` only when the sub-second part is
    not zero, then ``+00:00``.
    """
    x = _col(c)
    ts = F.timestamp_micros(x)
    frac = F.pmod(x, F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(base, fraction, F.lit("+00:00")))


def is_micro_timestamp_field(name: str, dtype: T.DataType) -> bool:
    """Fields treated as microsecond timestamps by name: integer, ending ``_DTTM`` or ``_TS``."""
    return isinstance(dtype, (T.LongType, T.IntegerType)) and (name.endswith("_DTTM") or name.endswith("_TS"))


def bytes_json(c) -> Column:
    """Bytes rendered as the JSON text ``{"__bytes__":"<base64>"}``."""
    return F.to_json(F.struct(base64_flat(c).alias("__bytes__")))


def base64_flat(c) -> Column:
    """Standard base64 without line breaks."""
    return F.regexp_replace(F.base64(_col(c)), "[\r\n]", "")


def norm_code(c) -> Column:
    """A code value compared without surrounding blanks and case."""
    return F.upper(F.trim(_col(c)))


def yyyymmdd_to_date(c) -> Column:
    """Text ``yyyyMMdd`` to DATE; text that is not a valid date gives null."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def is_json_document(text) -> Column:
    """Whether a text is exactly one valid JSON document.

    Spark's parsers stop after a first document. What follows it cannot both
    continue an array and continue an object, so the text must parse inside
    either.
    """
    t = _col(text)
    listed = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    member = F.json_object_keys(F.concat(F.lit('{"x":'), t, F.lit("}")))
    return F.coalesce((listed == 1) & member.isNotNull(), F.lit(False))


def json_document(text) -> Column:
    """A text that is exactly one valid JSON document as a VARIANT, else null; of a repeated member the last counts."""
    return F.when(is_json_document(text), F.try_parse_json(_col(text)))


# What change capture means by a whole number, by the tag of its schema: to SQL and back.
WIRE_TYPES = {
    "io.debezium.time.Date": (days_to_date, F.unix_date),
    "io.debezium.time.Timestamp": (millis_to_timestamp, timestamp_to_millis),
    "io.debezium.time.MicroTimestamp": (micros_to_timestamp, timestamp_to_micros),
    "org.apache.kafka.connect.data.Date": (days_to_date, F.unix_date),
    "org.apache.kafka.connect.data.Timestamp": (millis_to_timestamp, timestamp_to_millis),
}
TAG = "connect.name"


def tagged(df: DataFrame, record: T.StructType) -> DataFrame:
    """``df`` with the schema tags that ``record`` has for fields of the same names, ignoring case."""
    tags = {f.name.lower(): f.metadata for f in record.fields}
    return df.select(*[F.col(f"`{f.name}`").alias(f.name, metadata=f.metadata | tags.get(f.name.lower(), {}))
                       for f in df.schema.fields])


def _retyped(c: Column, dtype: T.DataType, metadata: dict, way: int) -> Column | None:
    """``c`` with all tagged values in it converted; None if it has none."""
    if metadata.get(TAG) in WIRE_TYPES:
        return WIRE_TYPES[metadata[TAG]][way](c)
    if isinstance(dtype, T.StructType):
        found = {f.name: _retyped(c[f.name], f.dataType, f.metadata, way) for f in dtype.fields}
        if any(x is not None for x in found.values()):
            fields = [(c[f.name] if found[f.name] is None else found[f.name]).alias(f.name, metadata=f.metadata)
                      for f in dtype.fields]
            return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType) and _retyped(F.lit(None), dtype.elementType, {}, way) is not None:
        return F.transform(c, lambda x: _retyped(x, dtype.elementType, {}, way))
    return None


def _all_retyped(df: DataFrame, way: int) -> DataFrame:
    found = {f.name: _retyped(F.col(f"`{f.name}`"), f.dataType, f.metadata, way) for f in df.schema.fields}
    return df.select(*[(F.col(f"`{f.name}`") if found[f.name] is None else found[f.name])
                       .alias(f.name, metadata=f.metadata) for f in df.schema.fields])


def to_sql_types(df: DataFrame) -> DataFrame:
    """Every column and nested field whose schema tag says so as a DATE or TIMESTAMP; all others unchanged."""
    return _all_retyped(df, 0)


def to_wire_types(df: DataFrame) -> DataFrame:
    """The inverse of :func:`to_sql_types`: tagged dates and times as the whole numbers that capture sends."""
    return _all_retyped(df, 1)
