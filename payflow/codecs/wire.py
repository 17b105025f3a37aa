"""Serialization and deserialization of flat JSON objects with named, typed fields.

Nearly all messages take the *fast path*: they are compact, have every field valid and in order,
and contain no escapes. These are matched by a single regex and split on commas. Other messages
fall back to Spark's JSON parser, restricted to standard JSON. Both paths produce the same values.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructType, VariantType

from payflow.functions import json_text
from payflow.functions.columns import prevent_pushdown
from payflow.functions.json_text import NUMBER_PATTERN, STRING_PATTERN
from payflow.functions.nulls import any_of
from payflow.schemas import TIMESTAMP, TEXT, build_schema

VALUE_COL = "msg_value"

_MEMBERS_COL = "_members"
_PARSED_COL = "_parsed"
_CORRUPT_RECORD_COL = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}

# List characters explicitly: Java uses a lookup table for them but checks ranges sequentially.
_FAST_PATH_CHARS = re.escape(string.ascii_letters + string.digits + " _-.:/@#+=")
_FAST_PATH_STRING_PATTERN = f'"[{_FAST_PATH_CHARS}]*"'
_NON_LEAP_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FAST_PATH_INSTANT_PATTERN = (
    rf'"\d{{4}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN})T{_TIME_OF_DAY_PATTERN}(?:Z|\.\d+Z)"'
)
# Matches from the end of the previous match to the next numeric field value, skipping strings.
_NEXT_NUMBER_FIELD_PATTERN = (
    rf'\G((?:{STRING_PATTERN}|[^":]++|:(?!\s*+-?[0-9]))*+:\s*+)({NUMBER_PATTERN})'
)


@dataclass(frozen=True)
class WireFormat:
    """JSON codec for rows of ``schema``. ``names`` maps columns to JSON fields, in wire order.

    If a field is duplicated, the last value is used. Content after the object is ignored.
    """

    schema: StructType
    names: Mapping[str, str]

    def encode(self, verbatim: Collection[str] = ()) -> Column:
        """Serialize a row as compact JSON, keeping nulls. ``verbatim`` columns are already JSON."""
        parts = []
        for column, field_name in self.names.items():
            value = F.col(column)
            data_type = self.schema[column].dataType
            token = value if column in verbatim else _format_value(value, data_type)
            parts += [F.lit("," if parts else "{"), F.lit(f'"{field_name}":')]
            parts += [F.coalesce(token, F.lit("null"))]
        return F.concat(*parts, F.lit("}"))

    def decode(self, messages: DataFrame, **extra_columns: Column) -> DataFrame:
        """Add the schema's columns, using null for fields that are missing, null or invalid.

        String columns keep other scalars as raw text, and objects and arrays as compact JSON.
        ``extra_columns`` adds columns derived from the typed columns and the predicates below.
        """
        value = F.col(VALUE_COL)
        # Quote numbers, or the parser would turn 10.00 into 10.0 and truncate long numbers.
        numbers_quoted = F.regexp_replace(value, _NEXT_NUMBER_FIELD_PATTERN, '$1"$2"')
        parsed = _parse_object(numbers_quoted, dict.fromkeys(self.names.values(), TEXT))
        output_columns = {
            column: F.col(column) for column in self.schema.names
        } | extra_columns
        return (
            messages.withColumn(
                _MEMBERS_COL, F.when(value.rlike(self._usual), F.split(value, ","))
            )
            .withColumn(_PARSED_COL, F.when(~_is_fast_path(), parsed))
            .withColumns(
                {
                    _get_raw_column_name(column): self._text(column)
                    for column in self.names
                }
            )
            .withColumns({column: self._value(column) for column in self.names})
            .select(
                *messages.columns,
                *(
                    prevent_pushdown(c).alias(name)
                    for name, c in output_columns.items()
                ),
            )
        )

    def is_unusual(self) -> Column:
        """Check whether a raw message misses the fast path and so may be malformed."""
        return ~F.col(VALUE_COL).rlike(self._usual).eqNullSafe(True)

    def is_object(self) -> Column:
        """Check whether the message starts with a complete, valid JSON object."""
        return _is_fast_path() | (
            F.isnotnull(_PARSED_COL) & F.col(_PARSED_COL)[_CORRUPT_RECORD_COL].isNull()
        )

    def has_other_fields(self, ignored_fields: Collection[str] = ()) -> Column:
        """Check whether the object has unknown top-level fields other than ``ignored_fields``."""
        unknown_fields = F.array_except(
            F.json_object_keys(VALUE_COL),
            F.lit([*self.names.values(), *ignored_fields]),
        )
        return ~_is_fast_path() & (F.size(unknown_fields) > 0)

    def has_every_field(self) -> Column:
        """Check whether all expected fields are present, even if null."""
        missing_fields = F.array_except(
            F.lit(list(self.names.values())), F.json_object_keys(VALUE_COL)
        )
        return _is_fast_path() | (F.size(missing_fields) == 0)

    def as_written(self, column: str) -> Column:
        """Return the raw text of the column's field, without quotes."""
        return F.col(_get_raw_column_name(column))

    def was_sent(self, column: str) -> Column:
        """Check whether the column's field has a non-null raw value, valid or not."""
        return F.isnotnull(_get_raw_column_name(column))

    def has_unreadable_field(self) -> Column:
        """Check for a type mismatch in any field. Objects and arrays fail even in string fields."""
        return any_of(
            (
                self._is_nested(field.name)
                if field.dataType == TEXT
                else self.was_sent(field.name) & F.isnull(field.name)
            )
            for field in self.schema.fields
        )

    @property
    def _usual(self) -> str:
        member_patterns = (
            f'"{field_name}":(?:{_get_fast_path_pattern(self.schema[column].dataType)}|null)'
            for column, field_name in self.names.items()
        )
        return r"^\{" + ",".join(member_patterns) + r"\}"

    def _text(self, column: str) -> Column:
        field_name = self.names[column]
        index = list(self.names).index(column)
        token_start = len(f'"{field_name}":') + (2 if index == 0 else 1)
        member = F.get(_MEMBERS_COL, index)
        if self.schema[column].dataType in (TEXT, TIMESTAMP):
            content = F.substring_index(
                F.substr(member, F.lit(token_start + 1)), '"', 1
            )
        else:
            content = F.substring_index(F.substr(member, F.lit(token_start)), "}", 1)
        is_null = F.substring(member, token_start, 1) == "n"
        return F.when(~_is_fast_path(), F.col(_PARSED_COL)[field_name]).when(
            ~is_null, content
        )

    def _value(self, column: str) -> Column:
        text = F.col(_get_raw_column_name(column))
        data_type = self.schema[column].dataType
        if data_type == TEXT:
            with_unquoted_numbers = self._parsed_again(column, TEXT)
            return F.when(
                self._opens_with_bracket(column), with_unquoted_numbers
            ).otherwise(text)
        return F.when(_is_fast_path(), text.try_cast(data_type)).otherwise(
            _parse_value(text, data_type)
        )

    def _is_nested(self, column: str) -> Column:
        is_string = (
            F.schema_of_variant(self._parsed_again(column, VariantType())) == "STRING"
        )
        return self._opens_with_bracket(column) & ~is_string.eqNullSafe(True)

    def _opens_with_bracket(self, column: str) -> Column:
        first_char = F.substring(F.col(_PARSED_COL)[self.names[column]], 1, 1)
        return first_char.isin("{", "[").eqNullSafe(True)

    def _parsed_again(self, column: str, data_type: DataType) -> Column:
        field_name = self.names[column]
        return _parse_object(F.col(VALUE_COL), {field_name: data_type})[field_name]


def _get_fast_path_pattern(data_type: DataType) -> str:
    """Return a regex for common values of a type. Every match is valid for that type."""
    if data_type == TEXT:
        return _FAST_PATH_STRING_PATTERN
    if data_type == TIMESTAMP:
        return _FAST_PATH_INSTANT_PATTERN
    if isinstance(data_type, DecimalType):
        # Reserve one integer digit for a possible rounding carry.
        return rf"-?(?:0|[1-9]\d{{0,{data_type.precision - data_type.scale - 2}}})(?:\.\d+)?"
    return r"-?(?:0|[1-9]\d{0,8})"


def _is_fast_path() -> Column:
    return F.isnotnull(_MEMBERS_COL)


def _get_raw_column_name(column: str) -> str:
    return f"_text_of_{column}"


def _parse_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    return F.from_json(
        text,
        build_schema(**fields, **{_CORRUPT_RECORD_COL: TEXT}),
        _STRICT_JSON_OPTIONS,
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    if data_type == TIMESTAMP:
        return json_text.parse_instant(text)
    if isinstance(data_type, DecimalType):
        return json_text.parse_decimal(text, data_type)
    return text.try_cast(data_type)


def _format_value(value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return json_text.format_text(value)
    if data_type == TIMESTAMP:
        return json_text.format_instant(value)
    if data_type == DoubleType():
        return json_text.format_double(value)
    return value.cast(data_type).cast(TEXT)
