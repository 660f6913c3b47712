"""Strict decoding of JSON messages into typed rows, and encoding of rows back to JSON."""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.types import StructField, StructType

from tripline import schemas
from tripline.functions.sql_text import is_in_sql

# One schema for all messages, or one per topic.
DeclaredSchema = StructType | Mapping[str, StructType]

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_WHITE_SPACE = r"' \t\r\n'"
# Allow five-digit years, because the last window of year 9999 ends in year 10000.
_ZONED_TIMESTAMP_PATTERN = (
    r"^(\d{4}|\+\d{5})-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Sentinel and corrupt-record field names, randomized so that producers cannot spoof them.
_END_MARK, _SYNTAX_ERROR = (
    f"{prefix}_{secrets.token_hex(8)}" for prefix in ("end", "error")
)
_STRICT_JSON = f"""
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_SYNTAX_ERROR}')
"""


def decode(messages: DataFrame, declared_schema: DeclaredSchema) -> DataFrame:
    """Parse each payload into the declared columns, adding a rejection ``reason`` for invalid messages.

    The reason is ``blank``, ``not_object`` or ``bad_field``. Fields match by exact name: missing fields are null
    and undeclared fields are ignored. Timestamps must be ISO-8601 with a time zone, to avoid ambiguity.
    """
    schema = (
        declared_schema
        if isinstance(declared_schema, StructType)
        else schemas.merge_schemas(*declared_schema.values())
    )
    typed_df = _parse(messages, schema.names).selectExpr(
        "*", *map(_cast_field_sql, schema)
    )
    type_error_conditions = [
        _is_mistyped_sql(field.name, declared_schema)
        for field in schema
        if field.dataType != schemas.STRING
    ]
    reason_sql = f"""CASE WHEN object.{_END_MARK} IS NOT NULL AND object.{_SYNTAX_ERROR} IS NULL
                      THEN IF({" OR ".join(type_error_conditions) or "false"}, 'bad_field', NULL)
                      WHEN btrim(payload, {_WHITE_SPACE}) != '' THEN 'not_object'
                      ELSE 'blank' END"""
    return typed_df.selectExpr("* EXCEPT (object)", f"{reason_sql} AS reason")


def _parse(messages: DataFrame, field_names: list[str]) -> DataFrame:
    """Add an ``object`` struct column with the given fields parsed as strings.

    Spark's parser ignores content after the first JSON value. To detect it, a sentinel field is inserted before
    the final brace, where it is parsed only if the payload is exactly one object. ``explode`` prevents the
    optimizer from repeating the parse for every field used downstream.
    """
    string_schema_ddl = ", ".join(
        f"`{name}` STRING" for name in (*field_names, _END_MARK, _SYNTAX_ERROR)
    )
    trimmed_sql = (
        f"IF(endswith(payload, '}}'), payload, btrim(payload, {_WHITE_SPACE}))"
    )
    # Strip the closing brace by slicing bytes, which avoids scanning the characters.
    unclosed_sql = "IF(endswith(trimmed, '}'), string(substr(binary(trimmed), 1, octet_length(trimmed) - 1)), NULL)"
    with_sentinel_sql = rf"""concat({unclosed_sql}, IF(trimmed RLIKE r'^\s*\{{\s*}}', '', ','), '"{_END_MARK}":""}}')"""
    parsed_sql = (
        f"from_json({with_sentinel_sql}, '{string_schema_ddl}', {_STRICT_JSON})"
    )
    return messages.selectExpr("*", f"{trimmed_sql} AS trimmed").selectExpr(
        "* EXCEPT (trimmed)", f"explode(array({parsed_sql})) AS object"
    )


def _cast_field_sql(field: StructField) -> str:
    value_sql = f"object.`{field.name}`"
    if field.dataType == schemas.TIMESTAMP:
        value_sql = (
            f"IF({value_sql} RLIKE r'{_ZONED_TIMESTAMP_PATTERN}', {value_sql}, NULL)"
        )
    return f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS `{field.name}`"


def _is_mistyped_sql(field_name: str, declared_schema: DeclaredSchema) -> str:
    cast_failed_sql = f"object.`{field_name}` IS NOT NULL AND `{field_name}` IS NULL"
    if isinstance(declared_schema, StructType):
        return cast_failed_sql
    return f"{cast_failed_sql} AND {is_in_sql('topic', (topic for topic in declared_schema if field_name in declared_schema[topic].names))}"


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded_df.filter(col("reason").isNull()).drop("reason", "payload")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with their rejection reason."""
    return decoded_df.filter(col("reason").isNotNull()).select(
        *schemas.REJECTED_MESSAGE.names
    )


def encode_json(*columns: str) -> Column:
    """Serialize ``columns`` as one flat JSON line, with explicit nulls and microsecond-precision UTC timestamps."""
    return to_json(struct(*columns), WRITE_OPTIONS)


def digest(*columns: str) -> Column:
    """Return a null-safe SHA-256 hash of ``columns``. Rows with equal values, including nulls, hash the same."""
    return unhex(sha2(encode_json(*columns), 256))
