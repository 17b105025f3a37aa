"""Repair quarantined payment messages so they can be replayed.

Only unambiguous fixes are applied: a truncated message, a timestamp without a time zone or an
amount like ``"1,250"`` stays in quarantine for manual review.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.codecs.payments import PAYMENT_JSON
from payflow.codecs.wire import VALUE_COL

_ORIGINAL_COL = "_original"
_APPLIED_COL = "_applied"


def _decode_double_encoded(text: Column) -> Column:
    strings = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(text.rlike(r'^\s*"') & (F.size(strings) == 1), F.get(strings, 0))


def _unwrap_array(text: Column) -> Column:
    return F.when(F.json_array_length(text) == 1, F.regexp_replace(text, r"^\s*\[", ""))


def _use_double_quotes(text: Column) -> Column:
    return F.when(~text.rlike(r'["\\]'), F.translate(text, "'", '"'))


def _correct_field_case(text: Column) -> Column:
    for name in PAYMENT_JSON.names.values():
        missing_field_pattern = rf'(?s)^(?!.*"{name}"\s*:)'
        top_level_pattern = rf'(\s*\{{(?:[^{{]*?,)?\s*")(?i:{name})("\s*:)'
        text = F.regexp_replace(
            text, missing_field_pattern + top_level_pattern, f"$1{name}$2"
        )
    return text


def _use_decimal_point(text: Column) -> Column:
    return F.regexp_replace(text, r'([{,]\s*"amount"\s*:\s*"-?\d+),(\d\d?")', "$1.$2")


# Applied in order. Each returns the repaired text, or null or unchanged text if it does not apply.
_REPAIRS: dict[str, Callable[[Column], Column]] = {
    "encoded_twice": _decode_double_encoded,
    "inside_array": _unwrap_array,
    "single_quotes": _use_double_quotes,
    "field_case": _correct_field_case,
    "decimal_comma": _use_decimal_point,
}


def repair_payments(
    invalid_df: DataFrame, ignorable_fields: Collection[str] = ()
) -> DataFrame:
    """Add ``repaired_value`` (a valid payment message) and ``repairs`` (the fixes applied).

    Both are null if the message cannot be repaired. An unknown field may be a misspelling or change
    the meaning of another field, so it is dropped only if it is listed in ``ignorable_fields`` and
    the message has all five payment fields.
    """
    df = invalid_df.withColumns(
        {_ORIGINAL_COL: F.col(VALUE_COL), _APPLIED_COL: F.lit([]).cast("array<string>")}
    )
    for name, repair in _REPAIRS.items():
        repaired_text = F.col("_mended")
        df = df.withColumn("_mended", repair(F.col(VALUE_COL))).withColumns(
            {
                VALUE_COL: F.coalesce(repaired_text, VALUE_COL),
                _APPLIED_COL: F.array_append(
                    _APPLIED_COL, F.when(repaired_text != F.col(VALUE_COL), name)
                ),
            }
        )
    decoded_df = PAYMENT_JSON.decode(
        df,
        readable=PAYMENT_JSON.is_object() & ~PAYMENT_JSON.has_unreadable_field(),
        has_extras=PAYMENT_JSON.has_other_fields(),
        harmless=PAYMENT_JSON.has_every_field()
        & ~PAYMENT_JSON.has_other_fields(ignorable_fields),
    )
    has_unknown_fields = F.col("has_extras")
    is_repaired = F.col("readable") & (~has_unknown_fields | F.col("harmless"))
    applied_repairs = F.array_append(
        _APPLIED_COL, F.when(has_unknown_fields, "unknown_fields")
    )
    return decoded_df.withColumn(VALUE_COL, F.col(_ORIGINAL_COL)).select(
        *invalid_df.columns,
        F.when(is_repaired, F.array_join(applied_repairs, ",")).alias("repairs"),
        F.when(is_repaired, PAYMENT_JSON.encode()).alias("repaired_value"),
    )
