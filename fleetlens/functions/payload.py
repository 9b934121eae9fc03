"""Classify and decode message payloads with Spark's JSON expressions.

A payload can be NULL, empty, invalid UTF-8, text that is not JSON, JSON
that is not an object, or a JSON object. Only the last one is a reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from fleetlens.schema import READING_SCHEMA

# JSON allows space, tab, line feed and carriage return around a value.
OBJECT_START = r"^[ \t\r\n]*\{"
BYTE_ORDER_MARK = "\ufeff"
#: Neither single quotes nor numbers spelled as words are JSON.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    return _col(value).cast("string")


def looks_like_object(value: Column | str) -> Column:
    """Valid UTF-8 whose first non-blank character opens an object."""
    text = payload_text(value)
    return F.is_valid_utf8(text) & text.rlike(OBJECT_START)


def _one_value(text: Column) -> Column:
    """Whether text is exactly one JSON value: it must parse as the only element of a list and of an object.

    Either test alone lets some text after the value pass. The parse of what
    follows the value rejects what those tests are lenient about, such as
    single quotes.
    """
    listed, held = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    followed = F.from_json(held, "struct<end: int>", STANDARD_JSON)["end"] == 1
    return F.coalesce(_only_field(text) & (F.json_array_length(listed) == 1) & followed, F.lit(False))


def _only_field(text: Column) -> Column:
    """Whether an object that holds ``text`` as its field has no other field and does not end before it."""
    return F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1


def payload_problem(value: Column | str) -> Column:
    """Why a payload is not one JSON object, or NULL when it is one.

    The first reason that applies: null_value, empty, not_utf8, not_json
    (including truncated text and white space alone), not_object.
    """
    v = _col(value)
    text = payload_text(v)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~_one_value(text), F.lit("not_json"))
        .when(~text.rlike(OBJECT_START), F.lit("not_object"))
    )


def is_json_value(value: Column | str) -> Column:
    """True when the payload is valid UTF-8 holding one JSON value of any kind."""
    v = _col(value)
    text = payload_text(v)
    return F.coalesce(F.is_valid_utf8(text) & _one_value(text), F.lit(False))


def reading_schema(fields=None) -> StructType:
    """The reading schema, or only its top-level ``fields`` (in schema order)."""
    if fields is None:
        return READING_SCHEMA
    wanted = set(fields)
    return StructType([f for f in READING_SCHEMA.fields if f.name in wanted])


def sole_value(text: Column, kind: str) -> Column:
    """``text`` parsed as a struct whose list ``v`` holds one value of type ``kind`` and whose ``end`` is 1.

    Anything else means that text is not exactly one JSON value: what follows
    a value either breaks the parse, adds to the list or hides ``end``. Text
    that closes the list itself is not parsed at all.
    """
    held = F.concat(F.lit('{"v":['), F.when(_only_field(text), text), F.lit('],"end":1}'))
    return F.from_json(held, f"struct<v: array<{kind}>, end: int>", STANDARD_JSON)


def _untyped_strings(kind: DataType) -> DataType:
    """``kind`` with VARIANT for each string, which keeps the JSON type of what was given."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _untyped_strings(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_untyped_strings(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _only_strings(value: Column, kind: DataType) -> Column:
    """``value`` in type ``kind``: a string where JSON gave a string, else NULL."""
    if isinstance(kind, StructType):
        fields = [_only_strings(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda element: _only_strings(element, kind.elementType))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(kind, StringType) else value


def parse_readings(rows: DataFrame, value: str, keep: Sequence[str], fields: Sequence[str] | None = None) -> DataFrame:
    """The ``keep`` columns and the reading in column ``value``, one row per row.

    All reading fields are NULL unless the value is one JSON object. Names
    are case-sensitive, unknown fields are ignored and a field whose JSON type
    does not fit its declared type is NULL while its siblings stay; one alert
    that is no object makes the whole list NULL. ``fields`` limits parsing to
    those top-level fields.

    The reading leaves its parse through a generator. Spark moves later
    filters no further down than that, so each payload is parsed once.
    """
    schema = reading_schema(fields)
    text = F.when(looks_like_object(value), payload_text(value))
    parsed = rows.select(*keep, sole_value(text, _untyped_strings(schema).simpleString()).alias("_parsed"))
    single = F.when((F.col("_parsed.end") == 1) & (F.size("_parsed.v") == 1), F.col("_parsed.v"))
    readings = parsed.select(*[F.col(c).alias(f"_keep_{c}") for c in keep], F.inline_outer(single))
    return readings.select(
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
        *[_only_strings(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
    )


def strip_bom(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")
