"""Test ordered operators against pure Python references across slicing configurations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from payflow.operators.ordered import OrderedRows
from payflow.operators.slices import Slices, SliceConfig
from payflow.session import settings_in_force
from tests.support import collect_multiset, get_max_partition_share, collect_rows

SCHEMA = "key string, place long, value long"
SLICING_CONFIGS = {
    "uncut": SliceConfig(candidate_share=0.0),
    "few_cuts": SliceConfig(candidate_share=1.0, max_cuts=7),
    "many_cuts": SliceConfig(candidate_share=1.0, min_cuts_per_key=1),
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

parametrize_slicing = pytest.mark.parametrize(
    "slicing", SLICING_CONFIGS.values(), ids=list(SLICING_CONFIGS)
)
parametrize_keys = pytest.mark.parametrize(
    "keys", [["key"], []], ids=["keyed", "overall"]
)


def generate_edge_case_rows(num_rows=400):
    """Generate rows with a hot key, a null key, a skewed sort key, null values and many duplicates."""
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            rng.choice([50, rng.randrange(-100, 100)]),
            rng.choice([None, 1, rng.randrange(-9, 9)]),
        )
        for _ in range(num_rows)
    ]


def group_rows(rows, keys):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if keys else None].append(row)
    return groups.values()


def nulls_first(values):
    return [(value is not None, value) for value in values]


@parametrize_slicing
@parametrize_keys
def test_running_sums_include_ties(table, keys, slicing):
    rows = generate_edge_case_rows()
    ordered = OrderedRows(table(SCHEMA, rows, files=4), keys, ["place"], slicing)
    result_df = ordered.with_running_sums(
        {"so_far": F.col("value")}, {"all": F.col("value")}
    )
    assert collect_multiset(result_df) == Counter(
        (
            *row,
            sum(value or 0 for _, position, value in group if position <= row[1]),
            sum(value or 0 for _, _, value in group),
        )
        for group in group_rows(rows, keys)
        for row in group
    )


@parametrize_slicing
@parametrize_keys
def test_preceding_min_and_max_exclude_ties(table, keys, slicing):
    rows = generate_edge_case_rows()
    ordered = OrderedRows(table(SCHEMA, rows, files=4), keys, ["place"], slicing)
    for method, agg_fn in (
        (ordered.with_max_before, max),
        (ordered.with_min_before, min),
    ):
        assert collect_multiset(method({"extreme": F.col("value")})) == Counter(
            (
                *row,
                agg_fn(
                    (v for _, p, v in group if p < row[1] and v is not None),
                    default=None,
                ),
            )
            for group in group_rows(rows, keys)
            for row in group
        )


@parametrize_slicing
@parametrize_keys
def test_finds_previous_row_across_slice_boundaries(table, keys, slicing):
    rows = [
        (key, 3 * i, value)
        for i, (key, _, value) in enumerate(generate_edge_case_rows())
    ]
    ordered = OrderedRows(table(SCHEMA, rows, files=4), keys, ["place"], slicing)
    result_df = ordered.with_previous("previous", carried=["value"])
    assert collect_multiset(result_df, "place", "previous.value") == Counter(
        (row[1], previous[2])
        for group in group_rows(rows, keys)
        for previous, row in zip([(None,) * 3, *group], group)
    )


@parametrize_slicing
@parametrize_keys
def test_duplicates_get_consecutive_row_numbers(table, keys, slicing):
    rows = generate_edge_case_rows() + [("hot", None, None)] * 30
    order_by = ["place", "value"] if keys else ["key", "place", "value"]
    result_df = OrderedRows(
        table(SCHEMA, rows, files=4), keys, order_by, slicing
    ).with_row_numbers("n")
    assert collect_multiset(result_df) == Counter(
        (*row, row_number)
        for group in group_rows(rows, keys)
        for row_number, row in enumerate(sorted(group, key=nulls_first), start=1)
    )


def test_large_duplicate_group_is_numbered_in_bounded_runs(spark):
    df = spark.range(600_000, numPartitions=8).select(
        F.least("id", F.lit(1_000)).alias("place")
    )
    numbered_df = OrderedRows(df, [], ["place"]).with_row_numbers("n", run_start="run")
    runs_df = numbered_df.groupBy("run").agg(
        F.min("n"), F.max("n"), F.count_distinct("n"), F.count("*")
    )
    next_row_number = 1
    for run_start, first, last, distinct_count, row_count in sorted(
        collect_rows(runs_df)
    ):
        assert run_start == first == next_row_number
        assert last - first + 1 == distinct_count == row_count <= 100_000
        next_row_number = last + 1
    assert next_row_number == 600_001


def test_row_numbering_rejects_nondeterministic_ordering(table):
    with pytest.raises(ValueError, match="value"):
        OrderedRows(table(SCHEMA, []), ["key"], ["place"]).with_row_numbers("n")


@pytest.mark.parametrize("place", ["id", "7"], ids=["one_key", "one_instant"])
def test_hot_key_is_distributed_across_partitions(spark, place):
    df = spark.range(80_000, numPartitions=32).selectExpr(
        "'hot' AS key", f"{place} AS place"
    )
    with settings_in_force(spark, NO_COALESCE_CONF):
        result_df = OrderedRows(df, ["key"], ["place"]).with_running_sums(
            {"n": F.lit(1)}
        )
        assert get_max_partition_share(result_df) < 0.3


def test_slice_lookup_scales_to_many_boundaries(spark):
    df = spark.range(60_000).select(F.least("id", F.lit(40_000)).alias("place"))
    slicing = SliceConfig(candidate_share=1.0, cuts_per_partition=10_000)
    with settings_in_force(spark, {"spark.sql.codegen.fallback": "false"}):
        result_df = OrderedRows(df, [], ["place"], slicing).with_running_sums(
            {"n": F.lit(1)}
        )
        assert (
            result_df.filter("n = if(place < 40000, place + 1, 60000)").count()
            == 60_000
        )


def test_slice_boundaries_respect_max_bytes(table):
    df = table("text string", [(f"{i:04d}" * 250,) for i in range(500)])
    slices = Slices(
        df, [], ["text"], SliceConfig(candidate_share=1.0, max_bytes=20_000)
    )
    assert 5 < slices.label(df).select("_slice").distinct().count() <= 21


def test_results_are_deterministic_under_task_retries(table):
    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        yield from batches
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2 == 0:
            raise RuntimeError("a failure made up for the test")

    def collect_numbered_rows(df):
        ordered = OrderedRows(
            df, ["key"], ["place", "value"], SLICING_CONFIGS["many_cuts"]
        )
        return collect_multiset(ordered.with_row_numbers("n"))

    input_df = table(SCHEMA, generate_edge_case_rows(), files=4)
    assert collect_numbered_rows(
        input_df.mapInArrow(fail_first_attempt, input_df.schema)
    ) == collect_numbered_rows(input_df)
