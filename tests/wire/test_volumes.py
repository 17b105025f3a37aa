"""Tests for encoding, decoding and consuming published volume window records."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from payflow.codecs.volumes import decode_volumes, encode_volumes
from payflow.jobs.volume import consume_volume_records
from payflow.schemas import RECORD, VOLUME_WINDOW
from tests.support import utc_time, multiset, collect_multiset, money, collect_rows

WINDOWS = [
    (None, utc_time("09:00"), utc_time("09:10"), money(0), 2),
    ('a "b"', utc_time("09:00"), utc_time("09:10"), money("-8.40"), 1),
    ('a "b"', utc_time("23:50"), utc_time("00:00", day=1), money(10), 3),
]


def test_zero_total_preserves_decimal_scale_and_key_defaults_to_value(table):
    expected_json = (
        '{"customerId":null,"totalAmount":0.00,"count":2,'
        '"windowStart":"2025-10-01T09:00:00Z","windowEnd":"2025-10-01T09:10:00Z"}'
    )
    windows_df = table(VOLUME_WINDOW, WINDOWS[:1])
    assert collect_rows(encode_volumes(windows_df)) == [(expected_json, expected_json)]
    assert collect_rows(encode_volumes(windows_df, key="customer_id")) == [
        (None, expected_json)
    ]


def test_windows_round_trip(table):
    assert collect_multiset(
        decode_volumes(encode_volumes(table(VOLUME_WINDOW, WINDOWS)))
    ) == multiset(*WINDOWS)


@pytest.mark.parametrize(
    "start", [253_402_300_200, -62_167_219_800], ids=["10000", "-0001"]
)
def test_years_outside_four_digit_range_round_trip(table, start):
    bounds = {"window_start": start, "window_end": start + 600}
    timestamp_cols = {
        name: F.timestamp_seconds(F.lit(seconds)) for name, seconds in bounds.items()
    }
    windows_df = table(VOLUME_WINDOW, WINDOWS[:1]).withColumns(timestamp_cols)
    decoded_df = decode_volumes(encode_volumes(windows_df))
    assert collect_rows(decoded_df, *map(F.unix_seconds, bounds)) == [
        tuple(bounds.values())
    ]


def test_consumer_deduplicates_redelivered_records(table):
    records_df = encode_volumes(table(VOLUME_WINDOW, WINDOWS * 2 + WINDOWS[:1]))
    assert collect_multiset(consume_volume_records(records_df)) == multiset(
        (None, date(2025, 10, 1), 1, money(0), 2),
        ('a "b"', date(2025, 10, 1), 2, money("1.60"), 4),
    )


def test_consumer_raises_on_malformed_record(table):
    # This synthetic record intentionally omits the window bounds.
    records_df = table(
        RECORD, [(None, '{"customerId":"a","totalAmount":1.00,"count":1}')]
    )
    with pytest.raises(PySparkException, match="Damaged volume record"):
        consume_volume_records(records_df).collect()
