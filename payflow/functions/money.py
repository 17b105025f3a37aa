"""Exact sums of monetary amounts. Currencies are never converted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from payflow.schemas import MONEY, TEXT, TRANSACTION_AMOUNT


def coalesce_to_zero(amount: Column | str) -> Column:
    """Cast the amount to a full-precision decimal, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def total(amount: Column | str = "amount") -> Column:
    """Sum signed amounts, treating nulls as zero. The result is never null."""
    return coalesce_to_zero(F.sum(amount))


def sum_exact(amount_col: str, decimals_col: str, scale: int) -> Column:
    """Sum signed amounts into a plain decimal string with ``max(decimals_col)`` decimal places.

    Integer and fractional parts are summed separately, since together they could exceed 38 digits.
    """
    one = F.lit(1).cast(DecimalType(1, 0))
    fraction_type = DecimalType(scale + 1, scale)
    fraction_sum = F.zeroifnull(
        F.sum(F.pmod(amount_col, one).cast(DecimalType(scale + 10, scale)))
    )
    floor = F.zeroifnull(F.sum(F.floor(amount_col).cast(DecimalType(27, 0)))) + F.floor(
        fraction_sum
    )
    fraction = F.pmod(fraction_sum, one).cast(fraction_type)
    needs_borrow = (floor < 0) & (fraction > 0)
    integer_part = F.abs(F.when(needs_borrow, floor + one).otherwise(floor))
    # Add one before casting so that tiny fractions are not printed in scientific notation.
    digits = (F.when(needs_borrow, one - fraction).otherwise(fraction) + one).cast(TEXT)
    fraction_text = F.when(
        F.max(decimals_col) > 0, F.substr(digits, F.lit(2), F.max(decimals_col) + 1)
    )
    return F.concat_ws(
        "", F.when(floor < 0, "-"), integer_part.cast(TEXT), fraction_text
    )


def sum_absolute(amount: Column | str = "amount") -> Column:
    """Sum absolute amounts. Return null if there are no non-null amounts."""
    return F.sum(F.abs(amount)).cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert a transaction amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a transaction amount."""
    return (cents.cast("decimal(12,0)") / 100).cast(TRANSACTION_AMOUNT)
