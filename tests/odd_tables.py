"""Build copies of the source tables with synthetic edge-case rows and data skew."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from payflow.sources.tables import ALL_TABLES
from tests.support import utc_time, midnight, make_payment, transaction

_PAYMENT_MESSAGE = (
    '{"paymentId":"1","amount":1.00,"customerId":"ann","status":"Settled",'
    '"settledAt":"2025-10-09T09:00:00Z"}'
)
_TRANSACTION_MESSAGE = (
    '{"id":"t","customerId":"ann","amount":-1.005,"createdAt":"2025-10-09T09:00:00Z"}'
)
_HOT_TIMESTAMP = utc_time("09:00", day=8)
_EDGE_CASE_CUSTOMER_IDS = (None, "", "ANN", "ann ", 'a"\\\t\x01', "é", "é", "￿", "😀")
_BOUNDARY_TIMESTAMPS = (
    utc_time("23:59:59.999999", day=4),
    utc_time("00:00", day=5),
    utc_time("00:00", day=12),
)


def _make_outgoing_transaction(amount: float, **overrides: object) -> dict:
    return transaction(_HOT_TIMESTAMP, **overrides) | {"amount": amount}


# Table name -> (row to duplicate to create skew, edge-case rows).
_EXTRA_ROWS_BY_TABLE = {
    "payment_messages": (
        {"msg_value": _PAYMENT_MESSAGE},
        [{}, {"msg_value": '{"status":"Settled"}'}],
    ),
    "transaction_messages": (
        {"msg_key": "ann", "msg_value": _TRANSACTION_MESSAGE},
        [{"msg_value": "[]"}],
    ),
    "payment_events": (
        make_payment(_HOT_TIMESTAMP),
        [
            {},
            make_payment(_HOT_TIMESTAMP, payment_id="2"),
            make_payment(_HOT_TIMESTAMP, "9" * 30, "rich", payment_id=None),
        ]
        + [
            make_payment(time, None, customer_id)
            for time in _BOUNDARY_TIMESTAMPS
            for customer_id in _EDGE_CASE_CUSTOMER_IDS
        ],
    ),
    "transaction_events": (
        transaction(_HOT_TIMESTAMP, settled_at=_HOT_TIMESTAMP),
        [{}, {"id": ""}, transaction(_HOT_TIMESTAMP, "-99999999.99", status="Pending")]
        + [
            transaction(time, amount, customer_id, id=customer_id, settled_at=time)
            for time, amount in zip(_BOUNDARY_TIMESTAMPS, (None, "1000.00", "0.01"))
            for customer_id in _EDGE_CASE_CUSTOMER_IDS
        ],
    ),
    "transaction_outbox": (
        _make_outgoing_transaction(1.005),
        [
            _make_outgoing_transaction(x)
            for x in (math.nan, math.inf, -math.inf, 1e-9, 99999999.995, 2e23, -0.0)
        ]
        + [
            _make_outgoing_transaction(0.0, customer_id=customer_id, id=None)
            for customer_id in _EDGE_CASE_CUSTOMER_IDS
        ],
    ),
    "events": (
        {"ts": midnight(8), "event_type": "click", "value": 0.25},
        [{}]
        + [
            {"ts": midnight(9), "value": x}
            for x in (None, math.nan, math.inf, -math.inf)
        ],
    ),
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy each table, adding edge-case rows and duplicating one row to about a third of the output."""
    for table in ALL_TABLES:
        source_table = pq.read_table(table.path(source_dir))
        hot_row, edge_case_rows = _EXTRA_ROWS_BY_TABLE[table.name]
        extra_rows = [
            {"partition_id": 0, "msg_offset": 10**12 + i, "arrived_at": _HOT_TIMESTAMP}
            | row
            for i, row in enumerate(
                edge_case_rows + [hot_row] * (len(source_table) // 2)
            )
        ]
        extra_table = pa.Table.from_pylist(extra_rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, extra_table]), table.path(target_dir)
        )
