"""Tests for repairing quarantined payments. Defects are synthetic, injected into valid messages."""

from __future__ import annotations

import json

from payflow.codecs.payments import decode_payments, invalid_payments
from payflow.codecs.repairs import repair_payments
from payflow.plans.messages.queries import (
    payments_quarantine,
    payments_quarantine_repairs,
)
from payflow.schemas import MESSAGE
from tests.support import collect_multiset, make_message_rows, collect_rows

VALID_MESSAGE = (
    '{"paymentId":"7","amount":12.50,"customerId":"ann","status":"Settled",'
    '"settledAt":"2025-10-01T09:00:00Z"}'
)
IGNORED_FIELDS = ["previous", "meta"]


def collect_repairs(table, messages):
    repairs_df = repair_payments(
        invalid_payments(table(MESSAGE, make_message_rows(*messages))), IGNORED_FIELDS
    )
    rows = collect_rows(repairs_df, "msg_value", "repairs", "repaired_value")
    return {msg: (repairs, repaired_value) for msg, repairs, repaired_value in rows}


def test_formatting_repairs_restore_original_message(table):
    decimal_comma_msg = VALID_MESSAGE.replace("12.50", '"12,50"')
    cases = {
        json.dumps(VALID_MESSAGE): "encoded_twice",
        f" [{VALID_MESSAGE}]": "inside_array",
        VALID_MESSAGE.replace('"', "'"): "single_quotes",
        VALID_MESSAGE.replace("customerId", "CustomerID").replace(
            "paymentId", "paymentid"
        ): "field_case",
        decimal_comma_msg: "decimal_comma",
        VALID_MESSAGE.replace("}", ',"previous":{"amount":1}}'): "unknown_fields",
        json.dumps(
            f"[{decimal_comma_msg}]"
        ): "encoded_twice,inside_array,decimal_comma",
    }
    assert collect_repairs(table, cases) == {
        msg: (repairs, VALID_MESSAGE) for msg, repairs in cases.items()
    }


def test_ambiguous_or_unrecoverable_messages_are_not_repaired(table):
    unrepairable = [
        *(
            None,
            "",
            "prose",
            '"prose"',
            "[]",
            "[7]",
            VALID_MESSAGE[:-9],
            f"[{VALID_MESSAGE},{VALID_MESSAGE}]",
        ),
        VALID_MESSAGE.replace("12.50", '"1,250"'),
        VALID_MESSAGE.replace("Z", ""),
        '{"event":"heartbeat"}',
        VALID_MESSAGE.replace("amount", "amt"),
        VALID_MESSAGE.replace('"amount"', '"meta":{"a":1},"Amount"'),
        VALID_MESSAGE.replace('"amount"', '"meta"'),
        VALID_MESSAGE.replace("customerId", "customer_id"),
        VALID_MESSAGE.replace("12.50", '1250,"unit":"cents"'),
        VALID_MESSAGE.replace("}", ',"Amount":99}'),
    ]
    assert collect_repairs(table, unrepairable) == dict.fromkeys(
        unrepairable, (None, None)
    )


def test_repairs_query_preserves_all_quarantined_rows_and_returns_valid_repairs(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    result_df = payments_quarantine_repairs(spark, data_dir)
    columns = ("partition_id", "msg_offset", "reason")
    assert collect_multiset(result_df, *columns) == collect_multiset(
        payments_quarantine(spark, data_dir), *columns
    )

    repaired_df = result_df.selectExpr("repaired_value AS msg_value").dropna()
    assert (
        decode_payments(repaired_df, stop_at_invalid=True).count()
        == repaired_df.count()
        > 0
    )
