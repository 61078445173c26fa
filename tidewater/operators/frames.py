"""Decode, probe and encode framed Avro messages.

A framed value is a magic byte 0, a big-endian schema id (4 bytes on change
topics, 8 on the agency feeds) and an Avro body written with that schema.
Decoding runs in ``mapInArrow`` tasks with the schemas resolved on the
driver from the registry; frames stay binary until then, so Spark prunes and
filters them like any other column. Header checks that need no schema stay
in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.functions import avro
from tidewater.functions.conversions import base64_flat, bytes_json
from tidewater.functions.decimals import json_key_decimals
from tidewater.functions.readable import json_text

# Header lengths tried, in order, when a topic's framing is not known:
# bare body, 4-byte id frame, 8-byte id frame, and two longer vendor headers.
PROBE_HEADER_LENGTHS = (0, 5, 9, 10, 13)


def artifact_id(topic: str) -> str:
    """Registry artifact that holds the value schemas of a topic."""
    return f"{topic}-value"


def topic_schemas(registry: list[dict], topic: str) -> dict[int, str]:
    """All registered value schemas of a topic, by schema id."""
    return {int(r["schema_id"]): r["schema_json"] for r in registry
            if r["artifact_id"] == artifact_id(topic)}


def latest_topic_version(registry: list[dict], topic: str) -> dict | None:
    """The registry's row of the newest value schema of a topic."""
    rows = [r for r in registry if r["artifact_id"] == artifact_id(topic)]
    return max(rows, key=lambda r: r["version"]) if rows else None


def latest_topic_schema(registry: list[dict], topic: str) -> str | None:
    latest = latest_topic_version(registry, topic)
    return latest["schema_json"] if latest else None


def frame_schema_id(value="value", id_len: int = 4) -> Column:
    """The schema id in a frame's header, read without decoding the body; null where there is no header."""
    framed = (F.length(value) > id_len) & (F.hex(F.substring(value, 1, 1)) == "00")
    return F.when(framed, F.conv(F.hex(F.substring(value, 2, id_len)), 16, 10).cast("long"))


def _payload_schema(schema: dict) -> dict:
    """The schema of the record that the field ``payload`` may hold, else ``schema`` itself."""
    for f in schema["fields"]:
        if f["name"] == "payload" and avro.value_schema(f["type"])["type"] == "record":
            return avro.value_schema(f["type"])
    return schema


def unwrapped(schema: dict, record: dict) -> tuple[dict, dict]:
    """A change envelope with its schema: the record in the field ``payload`` if there is one, else the whole."""
    inner = _payload_schema(schema)
    return (schema, record) if inner is schema or record["payload"] is None else (inner, record["payload"])


def record_type(schema_jsons: list[str], payload: bool = False) -> T.StructType:
    """Spark struct covering every given record version (added fields last), or what their ``payload`` holds."""
    schemas = [avro.parse_schema(s) for s in schema_jsons]
    return avro.merged_struct([_payload_schema(s) for s in schemas] if payload else schemas)


def _with_decoded(frames: DataFrame, number: T.StructField, decoding: Callable, result: T.StructType,
                  convert: Callable) -> DataFrame:
    """Add ``number``, ``decode_error`` and the fields of ``result`` to every message.

    ``decoding()`` is called once per task and gives a function of a topic and
    a value that returns (number, error, schema, record). ``convert(schema,
    record)`` gives the fields of ``result``; an :class:`AvroError` that it
    raises is the message's error.
    """
    added = T.StructType([number, T.StructField("decode_error", T.StringType()), *result.fields])
    out_schema = T.StructType([*frames.schema.fields, *added.fields])
    arrow_schema, added_type = to_arrow_schema(out_schema), pa.struct(list(to_arrow_schema(added)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoding()
        for batch in batches:
            rows = []
            for topic, value in zip(batch.column("topic").to_pylist(), batch.column("value").to_pylist()):
                found, error, schema, record = (None,) * 4 if value is None else decode(topic, value)
                fields = {}
                if record is not None:
                    try:
                        fields = convert(schema, record)
                    except avro.AvroError as e:
                        error = str(e)
                rows.append({number.name: found, "decode_error": error, **fields})
            columns = pa.array(rows, type=added_type).flatten()
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema=arrow_schema)

    return frames.mapInArrow(run, out_schema)


def _named_decoding(layouts: dict[str, dict[int, str]], id_len: int) -> Callable:
    """Decode with the schema that the header names, among those of the topic."""
    header = 1 + id_len

    def decoding():
        parsed = {t: {sid: avro.parse_schema(js) for sid, js in m.items()} for t, m in layouts.items()}
        decoders = {t: {sid: avro.decoder(s) for sid, s in m.items()} for t, m in parsed.items()}

        def decode(topic, value):
            if len(value) < header:
                return None, "frame shorter than its header", None, None
            if value[0] != 0:
                return None, f"unknown magic byte {value[0]}", None, None
            sid = int.from_bytes(value[1:header], "big")
            number = sid if sid < 1 << 63 else None
            if sid not in decoders.get(topic, {}):
                return number, f"schema id {sid} is not registered for topic {topic}", None, None
            try:
                return number, None, parsed[topic][sid], decoders[topic][sid](value[header:])
            except avro.AvroError as e:
                return number, str(e), None, None
        return decode
    return decoding


SCHEMA_ID = T.StructField("schema_id", T.LongType())


def decode_frames(frames: DataFrame, layouts: dict[str, dict[int, str]], id_len: int,
                  with_record: bool = True, payload: bool = False, json_without: str | None = None) -> DataFrame:
    """Decode framed values whose header names one of the topic's schema ids.

    Adds ``schema_id`` (the id read from the header), ``decode_error`` (null
    when decoded or when the value is null) and, with ``with_record``, a
    ``record`` struct holding the fields of every schema version involved, in
    their widest types. The body must use exactly all bytes after the header.
    With ``payload``, ``record`` is what the field of that name holds, where a
    message has one. ``json_without`` names a field, and adds all others of a
    record's own schema as the JSON text ``record_json``.
    """
    all_json = [m[sid] for m in layouts.values() for sid in sorted(m)]
    result = T.StructType([T.StructField("record", record_type(all_json, payload))] if with_record and all_json else [])
    if json_without:
        result = result.add("record_json", T.StringType())

    def convert(schema, record):
        schema, record = unwrapped(schema, record) if payload else (schema, record)
        found = {"record": avro.to_arrow_value(schema, record)}
        if json_without:
            others = dict(schema, fields=[f for f in schema["fields"] if f["name"] != json_without])
            found["record_json"] = json_text(others, record)
        return {name: found[name] for name in result.fieldNames()}

    return _with_decoded(frames, SCHEMA_ID, _named_decoding(layouts, id_len), result, convert)


IMAGES = ("after", "before", "envelope")


def render_changes(frames: DataFrame, layouts: dict[str, dict[int, str]], id_len: int, images=IMAGES) -> DataFrame:
    """Add the chosen ``images`` of every change as JSON text, with ``schema_id`` and ``decode_error``.

    ``after`` and ``before`` are the row images, with microsecond times as
    text; ``envelope`` is the whole change, with times as they are. All have
    the fields of the schema that wrote them, nulls included, and their
    variable-scale decimals as text. A null or missing image gives null.
    """
    result = T.StructType([T.StructField(i, T.StringType()) for i in images])

    def convert(schema, record):
        schema, record = unwrapped(schema, record)
        types = {f["name"]: f["type"] for f in schema["fields"]}
        out = {}
        for image in images:
            if image == "envelope":
                out[image] = json_text(schema, record)
            elif record.get(image) is not None:
                out[image] = json_text(types[image], record[image], micro_times=True)
        return out

    return _with_decoded(frames, SCHEMA_ID, _named_decoding(layouts, id_len), result, convert)


def probe_frames(frames: DataFrame, schema_by_topic: dict[str, str],
                 header_lengths=PROBE_HEADER_LENGTHS, with_json: bool = True) -> DataFrame:
    """Find the header length that makes each value decode under its topic's schema.

    Tries ``header_lengths`` in order, only those shorter than the value, and
    keeps the first whose remainder decodes using exactly all bytes. Adds
    ``header_len`` (null if none), ``decode_error`` and, with ``with_json``,
    the decoded record as ``value_json``, with whole numbers as they are on the
    wire. The schema id inside a header is not checked.
    """
    lengths = tuple(header_lengths)

    def decoding():
        parsed = {t: avro.parse_schema(js) for t, js in schema_by_topic.items()}
        decoders = {t: avro.decoder(s) for t, s in parsed.items()}

        def decode(topic, value):
            if topic not in decoders:
                return None, f"topic {topic} has no registered schema", None, None
            for n in lengths:
                if len(value) > n:
                    try:
                        return n, None, parsed[topic], decoders[topic](value[n:])
                    except avro.AvroError:
                        continue
            return None, "no header length gives a value of the topic schema", None, None
        return decode

    result = T.StructType([T.StructField("value_json", T.StringType())] if with_json else [])
    return _with_decoded(frames, T.StructField("header_len", T.IntegerType()), decoding, result,
                         lambda schema, record: {"value_json": json_text(schema, record)} if with_json else {})


def _wire_struct(record: Column, rtype: T.StructType) -> Column:
    """Timestamps as epoch microseconds, so the encoder sees plain integers."""
    fields = []
    for f in rtype.fields:
        c = record[f.name]
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        fields.append(c.alias(f.name))
    return F.struct(*fields)


def encode_frames(df: DataFrame, record_col: str, schema_json: str, schema_id: int,
                  id_len: int, out_col: str = "value") -> DataFrame:
    """Add ``out_col``: byte 0, the schema id in ``id_len`` big-endian bytes, the Avro body."""
    rtype = df.schema[record_col].dataType
    wire = df.withColumn("_wire", _wire_struct(F.col(record_col), rtype))
    out_schema = T.StructType([f for f in wire.schema.fields if f.name != "_wire"]
                              + [T.StructField(out_col, T.BinaryType())])
    arrow_schema = to_arrow_schema(out_schema)
    header = b"\x00" + int(schema_id).to_bytes(id_len, "big")
    keep = [f.name for f in out_schema.fields if f.name != out_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = avro.parse_schema(schema_json)
        enc = avro.encoder(schema)
        for batch in batches:
            out = []
            for rec in batch.column("_wire").to_pylist():
                if rec is None:
                    out.append(None)
                else:
                    out.append(header + enc(avro.from_arrow_value(schema, rec)))
            cols = [batch.column(n) for n in keep] + [pa.array(out, pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return wire.mapInArrow(run, out_schema)


def key_kind(key="key") -> tuple[Column, Column]:
    """Readable form of a message key: (kind, text).

    Null stays null (kind ``null``); valid UTF-8 that parses as JSON is
    ``json`` with variable-scale decimals decoded; other UTF-8 is ``text``;
    anything else is ``bytes`` rendered as ``{"__bytes__": base64}``.
    """
    k = F.col(key) if isinstance(key, str) else key
    valid = F.is_valid_utf8(k)
    as_text = F.when(valid, k.cast("string"))
    decoded = json_key_decimals(as_text)
    kind = (F.when(k.isNull(), F.lit("null"))
            .when(~valid, F.lit("bytes"))
            .when(decoded.isNotNull(), F.lit("json"))
            .otherwise(F.lit("text")))
    text = (F.when(k.isNull(), F.lit(None).cast("string"))
            .when(~valid, bytes_json(k))
            .when(decoded.isNotNull(), decoded)
            .otherwise(as_text))
    return kind, text


def text_or_bytes_key(key="key") -> Column:
    """A key as it is when it is valid UTF-8, else ``{"__bytes__": base64}``; null stays null."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.is_valid_utf8(k), k.cast("string")).when(k.isNotNull(), bytes_json(k))


def drop_tombstones(frames: DataFrame, value: str = "value") -> DataFrame:
    """Drop messages with a null value (tombstones); zero-length values stay."""
    return frames.where(F.col(value).isNotNull())


def quarantine_columns() -> list[Column]:
    """What a dump or a quarantine keeps of a message that did not decode: the error and its bytes in base64."""
    error = F.col("decode_error")
    return [error.alias("value_decode_error"), F.when(error.isNotNull(), base64_flat("value")).alias("value_raw_b64")]
