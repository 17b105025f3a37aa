"""Per-row counts and sums over a trailing time window.

Equivalent to ``SUM(x) OVER (PARTITION BY key ORDER BY time RANGE BETWEEN span PRECEDING AND CURRENT
ROW)``. Spark recomputes that frame for every row, in one task per key, which is quadratic for a hot
key. This module instead converts each row into two deltas: an entry at its event time and an exit
just after the span ends. The frame's aggregates are then running sums of the deltas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.functions.time import to_micros
from payflow.operators.ordered import OrderedRows
from payflow.schemas import MONEY

CHANGE_AT = "_change_at"
_IS_ENTRY = "_enters"
_COUNT_DELTA = "_count_change"
_SUM_DELTA = "_sum_change"


@dataclass(frozen=True)
class TrailingFrame:
    """A per-key window frame covering [time - ``span``, time], including all ties.

    ``count_as`` names the count of the frame's non-null amounts and ``sum_as`` their sum, which is
    null if there are none.
    """

    keys: Sequence[str]
    time: str
    amount: str
    span: timedelta
    count_as: str
    sum_as: str

    @property
    def lifetime_micros(self) -> int:
        """Microseconds from a row's event time until it exits the frame."""
        return to_micros(self.span) + 1

    def totals(self, df: DataFrame) -> DataFrame:
        """Return each row that has a timestamp, with its trailing count and sum."""
        return self.totals_from(self.changes(df))

    def changes(self, df: DataFrame) -> DataFrame:
        """Expand rows into entry and exit deltas, effective at ``CHANGE_AT`` (epoch microseconds)."""
        is_entry = F.col(_IS_ENTRY)
        sign = F.when(is_entry, 1).otherwise(-1)
        offset_micros = F.when(is_entry, 0).otherwise(self.lifetime_micros)
        amount = F.col(self.amount)
        # Exit deltas never appear in the output, so null their non-key columns to shrink the shuffle.
        columns = [
            name if name in self.keys else F.when(is_entry, F.col(name)).alias(name)
            for name in df.columns
        ]
        exploded = df.filter(F.isnotnull(self.time)).withColumn(
            _IS_ENTRY, F.explode(F.lit([True, False]))
        )
        return exploded.select(
            *columns,
            _IS_ENTRY,
            (F.unix_micros(self.time) + offset_micros).alias(CHANGE_AT),
            (sign * amount.isNotNull().cast("long")).alias(_COUNT_DELTA),
            F.when(is_entry, amount).otherwise(-amount).alias(_SUM_DELTA),
        )

    def totals_from(self, deltas: DataFrame) -> DataFrame:
        """Return the entry rows in ``deltas``, each with its trailing count and sum."""
        running_totals = OrderedRows(deltas, self.keys, [CHANGE_AT]).with_running_sums(
            {self.count_as: F.col(_COUNT_DELTA), self.sum_as: F.col(_SUM_DELTA)}
        )
        total = F.when(F.col(self.count_as) > 0, F.col(self.sum_as)).cast(MONEY)
        return (
            running_totals.filter(_IS_ENTRY)
            .withColumn(self.sum_as, total)
            .drop(_IS_ENTRY, CHANGE_AT, _COUNT_DELTA, _SUM_DELTA)
        )

    def balances(self, deltas: DataFrame) -> DataFrame:
        """Compact ``deltas`` into one net delta per key, dropping keys whose net count is zero."""
        net_deltas = deltas.groupBy(*self.keys).agg(
            F.max(CHANGE_AT).alias(CHANGE_AT),
            F.sum(_COUNT_DELTA).alias(_COUNT_DELTA),
            F.sum(_SUM_DELTA).cast(MONEY).alias(_SUM_DELTA),
        )
        return net_deltas.filter(F.col(_COUNT_DELTA) != 0)
