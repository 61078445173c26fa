"""Variable-scale decimals.

Change capture sends a decimal column whose scale differs per row as
``struct<scale:int, value:binary>``: ``value`` is the big-endian two's-complement
unscaled integer. Spark fixes one scale per column and caps precision at 38
digits, while these values have no digit limit, so rendering runs as an
Arrow-batched pandas UDF over Python's arbitrary-precision integers. The
per-value helper is a few lines; Spark does the partitioning.
"""

from __future__ import annotations

import base64
import binascii
import re
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.functions.conversions import is_json_document


def unscaled_to_text(unscaled: int, scale: int) -> str:
    """Exact plain-notation text of ``unscaled * 10**-scale``.

    A positive scale gives exactly ``scale`` fractional digits with a leading
    ``0`` below one; scale 0 an integer; a negative scale appends zeros.
    """
    sign = "-" if unscaled < 0 else ""
    digits = f"{Decimal(abs(unscaled)):f}"  # unlike int, without a limit on digits
    if scale <= 0:
        return sign + digits + ("0" * (-scale) if unscaled != 0 else "")
    digits = digits.rjust(scale + 1, "0")
    return f"{sign}{digits[:-scale]}.{digits[-scale:]}"


def bytes_to_text(value: bytes | None, scale: int | None) -> str | None:
    if value is None or scale is None:
        return None
    unscaled = int.from_bytes(bytes(value), "big", signed=True) if len(value) else 0
    return unscaled_to_text(unscaled, int(scale))


@F.pandas_udf(T.StringType())
def _vsd_text(scale: pd.Series, value: pd.Series) -> pd.Series:
    return pd.Series([bytes_to_text(v, s) if v is not None and not pd.isna(s) else None
                      for s, v in zip(scale, value)], dtype=object)


def vsd_text(c) -> Column:
    """Exact decimal text of a ``struct<scale,value>`` column; null stays null."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(_vsd_text(s["scale"], s["value"]))


def _is_decimal(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StructType) and {f.name: f.dataType for f in dtype.fields} == {
        "scale": T.IntegerType(), "value": T.BinaryType()}


def _text_type(dtype: T.DataType) -> T.DataType:
    """``dtype`` with text in place of every variable-scale decimal."""
    if _is_decimal(dtype):
        return T.StringType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _text_type(f.dataType), f.nullable, f.metadata) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_text_type(dtype.elementType), dtype.containsNull)
    return dtype


def _with_text(dtype: T.DataType, value):
    if value is None or _text_type(dtype) == dtype:
        return value
    if _is_decimal(dtype):
        return bytes_to_text(value["value"], value["scale"])
    if isinstance(dtype, T.ArrayType):
        return [_with_text(dtype.elementType, x) for x in value]
    return {f.name: _with_text(f.dataType, value[f.name]) for f in dtype.fields}


def decimals_as_text(df: DataFrame) -> DataFrame:
    """``df`` with every ``struct<scale:int, value:binary>`` in it, at any depth, as exact decimal text.

    Looks through structs and arrays; columns without such a decimal pass
    through as they are. A null, or one with a null part, stays null.
    """
    out_schema = _text_type(df.schema)
    if out_schema == df.schema:
        return df
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                column if _text_type(f.dataType) == f.dataType else
                pa.array([_with_text(f.dataType, v) for v in column.to_pylist()], type=arrow_schema.field(i).type)
                for i, (f, column) in enumerate(zip(df_fields, batch.columns, strict=True))], schema=arrow_schema)

    df_fields = df.schema.fields
    return df.mapInArrow(run, out_schema)


def normalized_number(text) -> Column:
    """Decimal text without trailing fractional zeros or a trailing point.

    Two renderings of the same number under different scales become equal.
    """
    t = F.col(text) if isinstance(text, str) else text
    stripped = F.when(t.contains("."), F.regexp_replace(F.regexp_replace(t, "0+$", ""), r"\.$", "")).otherwise(t)
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


# An object of just a scale and a base64 value, in either order. Quotes inside JSON
# strings are escaped, so in valid JSON this matches real objects only.
_SCALE, _VALUE = r'"scale"\s*:\s*(-?\d+)', r'"value"\s*:\s*"([A-Za-z0-9+/=\\]*)"'
DECIMAL_OBJECT = re.compile(rf"\{{\s*(?:{_SCALE}\s*,\s*{_VALUE}|{_VALUE}\s*,\s*{_SCALE})\s*\}}")


# Texts of more digits than this are not written out; no database has such a scale.
LARGEST_SCALE = 1_000_000


def _decimal_literal(found: re.Match) -> str:
    """The decimal as a JSON string; the object itself when its value is not base64 or its scale is out of range."""
    scale, value = found[1] or found[4], found[2] if found[1] else found[3]
    if len(scale) > 9 or abs(int(scale)) > LARGEST_SCALE:
        return found[0]
    try:
        raw = base64.b64decode(value.replace("\\/", "/"), validate=True)
    except binascii.Error:
        return found[0]
    return f'"{bytes_to_text(raw, int(scale))}"'


def replace_json_decimals(text: str) -> str:
    """Valid JSON text with its variable-scale decimals as strings; every other character stays."""
    return DECIMAL_OBJECT.sub(_decimal_literal, text)


@F.pandas_udf(T.StringType())
def _json_decimals(texts: pd.Series) -> pd.Series:
    return texts.map(replace_json_decimals, na_action="ignore")


def json_key_decimals(c) -> Column:
    """JSON text with its variable-scale decimal objects replaced by decimal text.

    Text that is not one JSON document gives null.
    """
    text = F.col(c) if isinstance(c, str) else c
    return _json_decimals(F.when(is_json_document(text), text))
