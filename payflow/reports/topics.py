"""Topic health metrics: load, idle periods and decoding failures."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.codecs.transactions import inspect_transactions
from payflow.functions.nulls import all_not_null
from payflow.functions.time import SECOND, add_duration, utc_date
from payflow.operators.ordered import OrderedRows


def decode_losses(messages: DataFrame) -> DataFrame:
    """Count the transaction messages and fields lost to lenient decoding per UTC arrival date."""
    is_object = F.col("is_object")
    conditions = {"skipped_count": ~is_object}
    for label, column in (("amount", "amount"), ("time", "created_at")):
        is_present = F.col(f"{column}_sent")
        conditions[f"absent_{label}_count"] = is_object & ~is_present
        conditions[f"unreadable_{label}_count"] = (
            is_object & is_present & F.isnull(column)
        )
    conditions["usable_count"] = is_object & all_not_null("amount", "created_at")
    return (
        inspect_transactions(messages)
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("message_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def partition_health(
    topics: Mapping[str, DataFrame], idle_timeout: timedelta = 5 * SECOND
) -> DataFrame:
    """Report load, offsets, key skew and idle periods per topic, partition and UTC day.

    An idle period is counted on the arrival date of the message that ends it.
    """
    topic_dfs = [
        messages.select(
            F.lit(topic).alias("topic"),
            "partition_id",
            "msg_offset",
            "arrived_at",
            "msg_key",
            F.zeroifnull(F.octet_length("msg_value")).alias("value_bytes"),
        )
        for topic, messages in topics.items()
    ]
    partition_cols = ["topic", "partition_id"]
    ordered = OrderedRows(
        functools.reduce(DataFrame.union, topic_dfs), partition_cols, ["msg_offset"]
    )
    ends_idle_period = F.col("arrived_at") > add_duration(
        "previous.arrived_at", idle_timeout
    )
    key_stats = (
        ordered.with_previous("previous", carried=["arrived_at"])
        .groupBy(
            *partition_cols, utc_date("arrived_at").alias("arrival_date"), "msg_key"
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(ends_idle_period).alias("silences"),
        )
    )
    keyed_message_count = F.when(all_not_null("msg_key"), F.col("messages")).otherwise(
        0
    )
    return key_stats.groupBy(*partition_cols, "arrival_date").agg(
        F.sum("messages").alias("message_count"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.max(keyed_message_count).alias("top_key_count"),
        F.sum("silences").alias("idle_count"),
    )
