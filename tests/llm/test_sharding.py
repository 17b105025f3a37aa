"""Test jump consistent hashing against the published algorithm, and shard and slot invariants."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from payflow.llm import queries, sharding
from payflow.session import settings_in_force
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import collect_multiset, get_max_partition_share, collect_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(table):
    rng = random.Random(1)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    shard_cols = [
        sharding.jump_hash(F.col("key"), count).alias(f"of{count}")
        for count in shard_counts
    ]
    for key, *actual in collect_rows(
        table("key long", zip(keys)).select("key", *shard_cols)
    ):
        assert actual == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shards_reassigns_proportional_share_of_rows(spark):
    df = spark.range(24_000).toDF("doc_id")
    old_shard, new_shard = (
        sharding.shard_for_key("doc_id", count) for count in (24, 30)
    )
    reassigned = collect_multiset(
        df.where(old_shard != new_shard).select("doc_id", new_shard)
    )
    assert reassigned == collect_multiset(sharding.get_reassigned_rows(df, 24, 30))
    assert reassigned.total() == pytest.approx(24_000 * 6 / 30, rel=0.05)


def test_hot_key_slot_assignment_is_distributed_and_deterministic(spark, table):
    df = table(
        DOCUMENT_SCHEMA, [(n if n % 2 else None, str(n)) for n in range(6000)], files=4
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_in_force(spark, shuffle_conf):
        sharded_df = sharding.with_shards(df, 3, tie_breakers=["text"])
        assert get_max_partition_share(sharded_df) < 0.1
        actual = collect_multiset(sharded_df)
    assert_contiguous_slots(row[2:] for row in actual.elements())
    assert actual == collect_multiset(
        sharding.with_shards(df.repartition(3), 3, tie_breakers=["text"])
    )


def test_writes_rows_to_assigned_shards(spark, documents, tmp_path):
    df = documents(map(str, range(100)))
    path = str(tmp_path / "shards")
    sharding.write_shards(df, path, 4)
    assert collect_multiset(spark.read.parquet(path)) == collect_multiset(
        sharding.with_shards(df, 4).drop("slot")
    )


def test_shard_query_satisfies_invariants_without_python_udfs(spark, data_root):
    sharded_df = queries.document_shard_assignments(spark, data_root / "sf0.01")
    assert (
        sharded_df.columns
        == "doc_id size text_crc32 law shard slot grown_shard".split()
    )
    actual = collect_rows(sharded_df, "shard", "slot", "grown_shard")
    assert {shard for shard, _, _ in actual} == set(range(24))
    assert all(new_shard in (shard, 24) for shard, _, new_shard in actual)
    assert_contiguous_slots(row[:2] for row in actual)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|SinglePartition", plan)
