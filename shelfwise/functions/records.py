"""Strict parsing and validation of single CSV and JSON lines, and of rating fields.

Spark's built-in readers are permissive with malformed input, whereas ingestion needs to detect it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    rlike,
    schema_of_variant,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

RATING_PATTERN = r"\A *-?[0-9]{1,9}([.][0-9]+)? *\z"
TIMESTAMP_PATTERN = r"\A *-?[0-9]{1,18} *\z"

# One RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON value types accepted for each declared type, as named by ``schema_of_variant``.
JSON_TYPE_PATTERNS = {
    StringType(): "^STRING",
    LongType(): "^BIGINT",
    DoubleType(): "^(BIGINT|DECIMAL|DOUBLE)",
}


def is_valid_id(value: Column | str) -> Column:
    """Return whether the id is non-empty. Never null."""
    return coalesce(octet_length(value) > 0, lit(False))


def is_valid_rating(text: Column | str) -> Column:
    """Return whether the text is a plain decimal number. Never null."""
    return coalesce(rlike(text, lit(RATING_PATTERN)), lit(False))


def is_valid_timestamp(text: Column | str) -> Column:
    """Return whether the text is an integer of at most 18 digits, and so fits in 64 bits. Never null."""
    return coalesce(rlike(text, lit(TIMESTAMP_PATTERN)), lit(False))


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Parse a line into ``n_fields`` unquoted fields, or null if the field count or quoting is invalid."""
    record_pattern = r"\A" + ",".join([CSV_FIELD_PATTERN] * n_fields) + r"\z"
    raw_fields = array(
        *[regexp_extract(line, record_pattern, group + 1) for group in range(n_fields)]
    )
    fields = when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
    return when(line.rlike(record_pattern), fields)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_json_object(line: Column) -> Column:
    """Return whether the line is exactly one valid JSON object. Never null.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped in an
    array and followed by a sentinel derived from its own hash, which must parse as the second element.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',{"_line_seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped, "array<struct<_line_seal: string>>", STRICT_JSON_OPTIONS
    )
    return coalesce(
        line.rlike(r"\A\s*\{") & (get(parsed, 1)["_line_seal"] == sentinel), lit(False)
    )


def parse_json_fields(line: Column, schema: StructType) -> Column:
    """Parse the top-level fields named in ``schema`` as variants, keeping the last value of a duplicate key."""
    variant_schema = StructType(
        [StructField(field.name, VariantType()) for field in schema]
    )
    return from_json(line, variant_schema, STRICT_JSON_OPTIONS)


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a field from ``parse_json_fields`` to ``data_type``, or return null if its JSON type does not match."""
    return when(
        schema_of_variant(value).rlike(JSON_TYPE_PATTERNS[data_type]),
        value.try_cast(data_type),
    )
