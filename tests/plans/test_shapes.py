"""Test the physical plan properties that queries need to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from payflow.codecs.transactions import decode_transactions
from payflow.plans.catalog import all_plans
from payflow.reports.daily import totals_per_day
from payflow.sources.tables import TRANSACTION_MESSAGES

PLANS = all_plans()


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["payments_volume", "daily_totals", "customer_id_counts"]
)
def test_core_queries_partially_aggregate_before_single_shuffle(
    spark, odd_data, explained, name
):
    exchange_subplans = explained(PLANS[name](spark, str(odd_data))).split("Exchange")[
        1:
    ]
    assert len(exchange_subplans) == 1 and "partial_count" in exchange_subplans[0]


def test_volume_scan_prunes_columns_and_pushes_down_status_filter(
    spark, odd_data, explained
):
    plan = explained(PLANS["payments_volume"](spark, str(odd_data)))
    assert "EqualNullSafe(status,Settled)" in plan
    assert "payment_id" not in plan and "arrived_at" not in plan


def test_messages_are_parsed_once_and_unused_fields_are_pruned(
    spark, odd_data, explained
):
    messages_df = TRANSACTION_MESSAGES.read(spark, odd_data)
    plan = explained(totals_per_day(decode_transactions(messages_df)))
    assert plan.count("split(") == plan.count("from_json(") == 1
    assert set(re.findall(r"AS _text_of_(\w+)#", plan)) == {"amount", "created_at"}


@pytest.mark.parametrize(
    "name",
    [
        "customer_count_changelog",
        "late_payments",
        "payment_status_transitions",
        "payment_window_details",
        "repeated_charge_suspects",
        "topic_partition_health",
        "trailing_week_totals",
        "volume_late_corrections",
    ],
)
def test_window_functions_partition_by_slice_on_skewed_data(
    spark, odd_data, explained, name
):
    plan = explained(PLANS[name](spark, str(odd_data)))
    window_nodes = [line for line in plan.splitlines() if "+- Window " in line]
    assert window_nodes and all("_slice#" in line for line in window_nodes)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_top_customers_scans_once_and_applies_group_limit_before_shuffle(
    spark, odd_data, explained
):
    result_df = PLANS["top_customers_daily"](spark, str(odd_data))
    result_df.collect()
    final_plan = explained(result_df).partition("Initial Plan")[0]
    assert re.search("WindowGroupLimit .* Partial", final_plan)
    assert final_plan.count("FileScan") == 1
