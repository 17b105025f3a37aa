"""Strict decoding and exact encoding of payments. All broken messages are made up for the test."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from payflow.codecs.payments import (
    PAYMENT_JSON,
    decode_payments,
    inspect_payments,
    invalid_payments,
    with_event_times,
)
from payflow.schemas import MESSAGE, PAYMENT
from tests.support import (
    utc_time,
    multiset,
    collect_multiset,
    make_message_rows,
    money,
    collect_rows,
)
from tests.wire import plain_python

VALID_MESSAGE = (
    '{"paymentId":"1","amount":10.00,"customerId":"cust-A","status":"Settled",'
    '"settledAt":"2025-07-13T12:06:42.529Z"}'
)
EXPECTED_ROW = (
    "1",
    money(10),
    "cust-A",
    "Settled",
    datetime(2025, 7, 13, 12, 6, 42, 529_000, UTC),
)


@pytest.fixture
def inspected(table):
    """Return a helper that maps each message to selected columns from `inspect_payments`."""

    def inspect_messages(messages, *columns):
        inspected_df = inspect_payments(table(MESSAGE, make_message_rows(*messages)))
        rows = collect_rows(inspected_df, "msg_value", *columns)
        return {
            msg: values[0] if len(values) == 1 else tuple(values)
            for msg, *values in rows
        }

    return inspect_messages


def test_canonical_message_round_trips_unchanged(table):
    decoded_df = decode_payments(table(MESSAGE, make_message_rows(VALID_MESSAGE)))
    assert collect_rows(decoded_df, *PAYMENT.names) == [EXPECTED_ROW]
    assert collect_rows(decoded_df.select(PAYMENT_JSON.encode())) == [(VALID_MESSAGE,)]


def test_reports_first_matching_rejection_reason(inspected):
    messages_by_reason = {
        None: [
            "{}",
            ' {"status":null} and more',
            '{"amount":"x","amount":1}',
            '{"status":"[1]"}',
        ],
        "empty": [None, "", " \t\r\n"],
        "not_object": [
            *(
                "prose",
                "null",
                "7",
                "[]",
                "[{}]",
                '"{}"',
                "{'amount':1}",
                VALID_MESSAGE[:-1],
            ),
            *('{"amount":NaN}', '{"amount":01}', '{"amount":1,}', '{"status":"a\tb"}'),
        ],
        "unknown_field": [
            '{"Amount":1}',
            '{"memo":null,"amount":"x"}',
            '{"_unparsed":"x"}',
        ],
        "bad_value": [
            *(
                '{"amount":"12,50"}',
                '{"amount":" 1"}',
                '{"amount":{}}',
                '{"amount":true}',
            ),
            *(
                '{"amount":""}',
                '{"amount":1e36}',
                '{"status":[1]}',
                '{"settledAt":1759309200}',
            ),
            '{"settledAt":"2025-10-01T09:00:00"}',
            VALID_MESSAGE.replace("07-13", "09-31"),
            VALID_MESSAGE.replace("10.00", "9" * 37),
        ],
    }
    expected = {
        msg: reason
        for reason, messages in messages_by_reason.items()
        for msg in messages
    }
    assert inspected(expected, "reason") == expected


def test_amounts_are_rounded_exactly_to_cents(inspected):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        '"7.5"': "7.50",
        "1.25E3": "1250",
        "1e-99999999": "0",
        "123456789012345678901234567890.12": "123456789012345678901234567890.12",
    }
    expected = {
        template.replace("10.00", raw): money(amount)
        for raw, amount in amounts.items()
        for template in (VALID_MESSAGE, '{ "amount" : 10.00 }')
    }
    assert inspected(expected, "amount") == expected


def test_timestamps_accept_utc_offsets_and_truncate_to_microseconds(inspected):
    timestamps = {
        "2025-10-01T11:00:00+02:00": utc_time("09:00"),
        "2025-10-01T09:00Z": utc_time("09:00"),
        "2025-10-01T09:00:00.123456789Z": utc_time("09:00:00.123456"),
    }
    expected = {
        VALID_MESSAGE.replace("2025-07-13T12:06:42.529Z", raw): ts
        for raw, ts in timestamps.items()
    }
    assert inspected(expected, "settled_at") == expected


def test_string_fields_preserve_text_of_any_json_scalar(inspected):
    ids = {
        "41": "41",
        "1.50": "1.50",
        "true": "true",
        '"\\u00e9\\n"': "é\n",
        '"null"': "null",
    }
    expected = {
        VALID_MESSAGE.replace('"1"', raw): payment_id for raw, payment_id in ids.items()
    }
    assert inspected(expected, "payment_id") == expected


def test_long_messages_are_parsed_without_truncation(inspected):
    long_id = 'x\\"' * 100_000
    valid_msg = f'{{"customerId":"{long_id}","amount":2}}'
    invalid_msg = f'{{"status":"{long_id}","memo":1}}'
    assert inspected([valid_msg, invalid_msg], "reason", "amount") == {
        valid_msg: (None, money(2)),
        invalid_msg: ("unknown_field", None),
    }


def test_decoding_corrupted_messages_matches_python_reference(inspected):
    def decode_with_reference(msg):
        fields = plain_python.leading_object(msg)
        if fields is None:
            return "not_object"
        if fields.keys() - PAYMENT_JSON.names.values():
            return "unknown_field"
        try:
            return (
                plain_python.scalar_to_text(fields.get("paymentId")),
                plain_python.as_amount(fields.get("amount"), 36),
                plain_python.scalar_to_text(fields.get("customerId")),
                plain_python.scalar_to_text(fields.get("status")),
                plain_python.as_instant(fields.get("settledAt")),
            )
        except plain_python.FieldDecodeError:
            return "bad_value"

    messages = plain_python.generate_corrupted_messages(VALID_MESSAGE, 20_000, seed=1)
    actual = inspected(messages, "reason", *PAYMENT.names)
    mismatches = {
        msg: row
        for msg, row in actual.items()
        if (row[0] or row[1:]) != decode_with_reference(msg)
    }
    assert not mismatches


def test_every_message_is_either_decoded_or_listed_as_invalid(table):
    dates = [
        f"{y}-{m:02d}-{d:02d}"
        for y in (2024, 2025)
        for m in range(14)
        for d in range(33)
    ]
    messages = [
        None,
        "{}",
        *plain_python.generate_corrupted_messages(VALID_MESSAGE, 5_000, seed=7),
    ]
    messages += [VALID_MESSAGE.replace("2025-07-13", date) for date in dates]
    messages += [
        VALID_MESSAGE.replace("12:06:42", time)
        for time in ("24:00:00", "23:60:00", "23:59:60")
    ]
    messages += [
        VALID_MESSAGE.replace("10.00", "9" * digits + ".999") for digits in (35, 36)
    ]
    messages_df = table(MESSAGE, make_message_rows(*messages))
    valid, invalid = (
        collect_multiset(f(messages_df), "msg_offset")
        for f in (decode_payments, invalid_payments)
    )
    assert (
        valid
        and invalid
        and valid + invalid == collect_multiset(messages_df, "msg_offset")
    )


def test_strict_mode_raises_with_reason_and_offset_despite_downstream_filter(table):
    decoded_df = decode_payments(
        table(MESSAGE, make_message_rows(VALID_MESSAGE, '{"fee":1}')),
        stop_at_invalid=True,
    )
    with pytest.raises(PySparkException, match='unknown_field.*"msg_offset":1'):
        decoded_df.filter("status = 'Settled'").count()


def test_event_time_falls_back_to_the_record_timestamp(table):
    pre_epoch_msg = '{"settledAt":"1969-12-31T23:59:59.9995Z"}'
    invalid_msg = '{"settledAt":"2025-10-01T09:00:00Z","fee":1}'
    messages_df = table(
        MESSAGE,
        make_message_rows(
            pre_epoch_msg, invalid_msg, "{}", arrived_at=utc_time("12:00")
        ),
    )
    arrival_ms = int(utc_time("12:00").timestamp()) * 1000
    assert collect_rows(
        with_event_times(messages_df), "event_time_ms", "time_source"
    ) == [
        (-1, "payload"),
        (arrival_ms, "record"),
        (arrival_ms, "record"),
    ]


def test_edge_case_payments_round_trip(table):
    texts = [
        "",
        " padded ",
        'q"\\',
        "\t\x00\x1f\x7f",
        "é😀e\u0301\u2028",
        "[x]",
        "a,b}",
        "null",
    ]
    rows = [
        (text, money("-0.01"), text, text, utc_time("09:00:00.000001"))
        for text in texts
    ]
    rows += [
        (None,) * 5,
        ("1", money("9" * 36 + ".99"), "c", "s", datetime(1, 1, 1, tzinfo=UTC)),
    ]
    encoded_df = table(PAYMENT, rows).select(PAYMENT_JSON.encode().alias("msg_value"))
    assert collect_multiset(
        decode_payments(encoded_df, stop_at_invalid=True)
    ) == multiset(*rows)


def test_timestamps_encode_with_fewest_of_0_3_or_6_fractional_digits(table):
    fractions = [
        "",
        ".100",
        ".120",
        ".123",
        ".123400",
        ".123450",
        ".123456",
        ".000010",
        ".010",
    ]
    # 02:30 on this date falls in a DST gap in the session time zone.
    timestamps = [f"2025-03-09T02:30:00{fraction}Z" for fraction in fractions]
    timestamps.append("1969-12-31T23:59:59.900Z")
    payments_df = table(
        PAYMENT, [{"settled_at": datetime.fromisoformat(ts)} for ts in timestamps]
    )
    null_fields = '"paymentId":null,"amount":null,"customerId":null,"status":null'
    expected = [(f'{{{null_fields},"settledAt":"{ts}"}}',) for ts in timestamps]
    assert collect_rows(payments_df.select(PAYMENT_JSON.encode())) == expected
