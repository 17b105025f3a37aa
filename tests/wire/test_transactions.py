"""Lenient decoding and encoding of transactions. All broken messages are made up for the test."""

from __future__ import annotations

import json
import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from payflow.codecs.transactions import OUTBOX_JSON, decode_transactions
from payflow.functions.json_text import format_double
from payflow.reports.topics import decode_losses
from payflow.schemas import MESSAGE, OUTBOX_TRANSACTION, TRANSACTION
from tests.support import utc_time, make_message_rows, money, collect_rows
from tests.wire import plain_python

VALID_MESSAGE = (
    '{"id":"a-1","customerId":"ann","amount":18.4,"currency":"GBP","status":"Pending",'
    '"createdAt":"2025-10-01T09:00:05.123456Z","settledAt":null}'
)


def collect_decoded_rows(table, messages, *columns):
    return collect_rows(
        decode_transactions(table(MESSAGE, make_message_rows(*messages))), *columns
    )


def test_outbox_row_encodes_canonically_and_decodes_with_millisecond_precision(table):
    row = ("a-1", "ann", 18.4, "GBP", "Pending", utc_time("09:00:05.123456"), None)
    assert collect_rows(
        table(OUTBOX_TRANSACTION, [row]).select(OUTBOX_JSON.encode())
    ) == [(VALID_MESSAGE,)]
    assert collect_decoded_rows(table, [VALID_MESSAGE], *TRANSACTION.names) == [
        ("a-1", "Pending", utc_time("09:00:05.123"), None, "ann", "GBP", money("18.40"))
    ]


def test_skips_only_messages_without_a_leading_json_object(table):
    messages = [
        None,
        " ",
        "{}",
        VALID_MESSAGE[:-1],
        f"[{VALID_MESSAGE}]",
        json.dumps(VALID_MESSAGE),
        '{"other":{}} etc.',
    ]
    assert collect_decoded_rows(table, messages, "msg_offset") == [(2,), (6,)]


def test_invalid_field_becomes_null_without_affecting_other_fields(table):
    messages = [
        VALID_MESSAGE.replace("18.4", '"12,50"'),
        VALID_MESSAGE.replace("18.4", "99999999.995"),
        VALID_MESSAGE.replace("18.4", "99999999.994").replace("456Z", "456"),
    ]
    assert collect_decoded_rows(table, messages, "id", "amount", "created_at") == [
        ("a-1", None, utc_time("09:00:05.123")),
        ("a-1", None, utc_time("09:00:05.123")),
        ("a-1", money("99999999.99"), None),
    ]


def test_string_fields_coerce_non_string_values_to_compact_json(table):
    msg = '{"id": {"a": [1, "b"], "n": 2}, "status": false, "currency": "x", "currency": 826}'
    assert collect_decoded_rows(table, [msg], "id", "status", "currency") == [
        ('{"a":[1,"b"],"n":2}', "false", "826")
    ]


def test_decoding_corrupted_messages_matches_python_reference(table):
    def convert_or_none(convert, *args):
        try:
            return convert(*args)
        except plain_python.FieldDecodeError:
            return None

    def decode_with_reference(fields):
        ts = convert_or_none(plain_python.as_instant, fields.get("createdAt"))
        truncated_ts = ts and ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        amount = convert_or_none(plain_python.as_amount, fields.get("amount"), 8)
        return (
            plain_python.scalar_to_text(fields.get("customerId")),
            amount,
            truncated_ts,
        )

    messages = plain_python.generate_corrupted_messages(VALID_MESSAGE, 20_000, seed=2)
    objects = enumerate(map(plain_python.leading_object, messages))
    expected = {
        (offset, *decode_with_reference(fields))
        for offset, fields in objects
        if fields is not None
    }
    actual = set(
        collect_decoded_rows(
            table, messages, "msg_offset", "customer_id", "amount", "created_at"
        )
    )
    assert not {messages[row[0]] for row in actual ^ expected}


def test_doubles_are_formatted_in_decimal_or_scientific_notation(table):
    cases = [
        *(
            (12.0, "12.0"),
            (-0.0, "-0.0"),
            (0.001, "0.001"),
            (0.1 + 0.2, "0.30000000000000004"),
        ),
        *((1.25e7, "1.25E7"), (9.9e-4, "9.9E-4"), (2e23, "2.0E23"), (None, None)),
        *((math.nan, '"NaN"'), (math.inf, '"Infinity"'), (-math.inf, '"-Infinity"')),
    ]
    doubles_df = table("x double", [(number,) for number, _ in cases])
    assert collect_rows(doubles_df.select(format_double(F.col("x")))) == [
        (text,) for _, text in cases
    ]


def test_doubles_round_trip_with_fewest_significant_digits(table):
    rng = random.Random(3)
    samples = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3_000)]
    samples += [
        rng.randrange(10**5) * 10.0 ** rng.randrange(-20, 30) for _ in range(3_000)
    ]
    doubles_df = table(
        "x double", [(x,) for x in samples if 1e-300 < abs(x) < math.inf]
    )

    def count_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    rows = collect_rows(doubles_df.select("x", format_double(F.col("x"))))
    assert not [
        (x, t)
        for x, t in rows
        if float(t) != x or count_digits(t) != count_digits(repr(x))
    ]


def test_decode_losses_distinguishes_missing_from_unparseable_fields(table):
    messages = [
        VALID_MESSAGE,
        "prose",
        "{}",
        VALID_MESSAGE.replace("18.4", "1e9"),
        '{"amount":1,"createdAt":"today"}',
    ]
    (report,) = (
        decode_losses(table(MESSAGE, make_message_rows(*messages)))
        .drop("arrival_date")
        .collect()
    )
    assert report.asDict() == {
        "message_count": 5,
        "skipped_count": 1,
        "absent_amount_count": 1,
        "unreadable_amount_count": 1,
        "absent_time_count": 1,
        "unreadable_time_count": 1,
        "usable_count": 1,
    }
