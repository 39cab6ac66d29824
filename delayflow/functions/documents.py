"""Strict JSON parsing and serialization using per-field codecs.

``from_json`` alone is too permissive for external input: it ignores trailing content after the first value,
coerces numbers in string fields, and cannot distinguish a type mismatch from a malformed line. These
expressions add those checks while still parsing a valid line only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from delayflow.functions.times import from_epoch_millis, iso_date, iso_instant, utc_date
from delayflow.functions.values import ColumnOrName, as_column, finite, is_finite

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class FieldCodec:
    """Decoder and encoder for converting between a JSON value and a column of ``sql_type``."""

    sql_type: str
    parsed_as: str
    read: Callable[[Column], Column] = _identity
    write: Callable[[Column], Column] = _identity


@dataclass(frozen=True)
class Field:
    """Mapping from a case-sensitive JSON key to a column."""

    key: str
    column: str
    kind: FieldCodec

    def of(self, codec: FieldCodec) -> Field:
        return replace(self, kind=codec)


def variant_text(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_number(value: Column) -> Column:
    """Extract a JSON number from a variant, returning null for any other type."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _unwrap(value: Column, tag: str) -> Column:
    return try_variant_get(value, f"$['{tag}']", "variant")


def _read_utc_date(text: Column) -> Column:
    return coalesce(iso_date(text), utc_date(iso_instant(text)))


def _read_object_id(value: Column) -> Column:
    return variant_text(_unwrap(value, "$oid"))


def _write_object_id(text: Column) -> Column:
    return struct(text.alias("$oid"))


def _read_extended_instant(value: Column) -> Column:
    date = _unwrap(value, "$date")
    text = coalesce(variant_text(value), variant_text(date))
    millis_text = variant_text(_unwrap(date, "$numberLong"))
    millis = coalesce(
        variant_number(date).try_cast("bigint"), millis_text.try_cast("bigint")
    )
    return coalesce(iso_instant(text), from_epoch_millis(millis))


def _read_extended_number(value: Column) -> Column:
    return coalesce(
        variant_number(value),
        variant_text(_unwrap(value, "$numberDouble")).try_cast("double"),
    )


def _read_any_double(value: Column) -> Column:
    double_text = variant_text(_unwrap(value, "$numberDouble"))
    non_finite = when(
        double_text.isin("NaN", "Infinity", "-Infinity"), double_text.try_cast("double")
    )
    return coalesce(finite(variant_number(value)), non_finite)


def _write_extended_number(number: Column) -> Column:
    extended_json = to_variant_object(
        struct(number.cast("string").alias("$numberDouble"))
    )
    return when(~is_finite(number), extended_json).otherwise(number.cast("variant"))


ANY = FieldCodec("variant", "variant")
TEXT = FieldCodec("string", "variant", variant_text)
INTEGER = FieldCodec("int", "int")
NUMBER = FieldCodec("double", "double", finite, finite)
DATE = FieldCodec("date", "string", iso_date)
INSTANT = FieldCodec("timestamp", "string", iso_instant)
DATE_OR_INSTANT = FieldCodec("date", "string", _read_utc_date)

# Extended JSON, which document stores use to export ids, timestamps and non-finite numbers.
OBJECT_ID = FieldCodec("string", "variant", _read_object_id, _write_object_id)
EXTENDED_INSTANT = FieldCodec("timestamp", "variant", _read_extended_instant)
EXTENDED_NUMBER = FieldCodec(
    "double", "variant", _read_extended_number, _write_extended_number
)
# Uses Extended JSON only for NaN, Infinity and -Infinity, which plain JSON numbers cannot represent.
ANY_DOUBLE = FieldCodec("double", "variant", _read_any_double, _write_extended_number)


def _end_sentinel(text: Column) -> Column:
    """Return a sentinel to append to the input. The parser reaches it only after consuming the entire input."""
    return xxhash64(text).cast("string")


def is_json(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one well-formed JSON value of any type. Never returns null."""
    text = as_column(text)
    sentinel = _end_sentinel(text)
    items = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _READ_OPTIONS,
    )
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def parse_object(text: ColumnOrName, fields: Sequence[Field]) -> Column:
    """Parse the fields into a struct, returning null unless the input is exactly one well-formed JSON object."""
    text = as_column(text)
    sentinel = _end_sentinel(text)
    json_fields_ddl = "".join(
        f"`{field.key}`: {field.kind.parsed_as}, " for field in fields
    )
    columns_ddl = "".join(
        f"`{field.column}`: {field.kind.parsed_as}, " for field in fields
    )
    envelope = from_json(
        concat(lit('{"items":['), text, lit(',{"end_mark":"'), sentinel, lit('"}]}')),
        f"items array<struct<{json_fields_ddl}end_mark: string>>, fault string",
        _READ_OPTIONS,
    )

    def extract_valid_object(parsed: Column) -> Column:
        is_fully_parsed = get(parsed["items"], 1)["end_mark"] == sentinel
        is_well_formed = when(parsed["fault"].isNull(), True).otherwise(is_json(text))
        return when(is_fully_parsed & is_well_formed, get(parsed["items"], 0))

    return transform(array(envelope), extract_valid_object)[0].cast(
        f"struct<{columns_ddl}end_mark: string>"
    )


def to_json_document(fields: Sequence[Field]) -> Column:
    """Serialize the fields' columns as a JSON object, preserving nulls and microsecond timestamp precision."""
    values = (field.kind.write(col(field.column)).alias(field.key) for field in fields)
    return to_json(struct(*values), _WRITE_OPTIONS)


def column_names(fields: Sequence[Field]) -> list[str]:
    return [field.column for field in fields]


def column_schema(fields: Sequence[Field]) -> str:
    """Return the DDL schema of the decoded columns."""
    return ", ".join(f"{field.column} {field.kind.sql_type}" for field in fields)
