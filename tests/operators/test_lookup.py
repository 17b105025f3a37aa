"""Test broadcast and salted joins against a lookup table with unique join keys."""

from __future__ import annotations

from collections import Counter

import pytest

from payflow.operators.lookup import MAX_BROADCAST_BYTES, _find_hot_buckets, lookup_join
from payflow.session import settings_in_force
from tests.support import multiset, collect_multiset, get_max_partition_share

FORCE_SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LIMITS = {"hot": 1, "k1": 2, "unused": 3}


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_returns_each_input_row_exactly_once(table, max_bytes):
    keys = ["hot"] * 3_000 + [None] * 2_000 + [f"k{i}" for i in range(50)]
    df = table("key string, n long", zip(keys, range(len(keys))), files=4)
    result_df = lookup_join(
        df, table("key string, limit long", LIMITS.items()), "key", max_bytes
    )
    assert collect_multiset(result_df) == Counter(
        (key, n, LIMITS.get(key)) for n, key in enumerate(keys)
    )


def test_empty_input_returns_empty_result(table):
    limits_df = table("key string, limit long", LIMITS.items())
    assert lookup_join(
        table("key string", []), limits_df, "key", max_broadcast_bytes=0
    ).isEmpty()


def test_salt_counts_scale_with_exact_row_counts(spark, table):
    key_counts = Counter(hot=500, warm=119, mild=11, cool=10)
    df = table("key string", zip(key_counts.elements()), files=4)
    with settings_in_force(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert collect_multiset(_find_hot_buckets(df, "key"), "_salts") == multiset(
            (50,), (12,), (2,)
        )


def test_hot_key_is_salted_when_lookup_exceeds_broadcast_limit(spark, table):
    df = spark.range(50_000, numPartitions=32).selectExpr(
        "if(id < 0, '', 'hot') AS key"
    )
    limits_df = table("key string, limit long", LIMITS.items())
    with settings_in_force(spark, FORCE_SHUFFLE_JOIN_CONF):
        assert (
            get_max_partition_share(
                lookup_join(df, limits_df, "key", max_broadcast_bytes=0)
            )
            < 0.3
        )
