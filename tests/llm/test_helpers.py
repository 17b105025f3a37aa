"""Tests comparing the corpus operators' shared array and Spark helpers with plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from payflow.llm import arrays, frames
from payflow.llm.words import Words
from payflow.operators import bloom
from payflow.session import settings_in_force
from tests.support import multiset, collect_multiset

HASH_STRATEGY = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2**64 - 1])


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é \n", max_size=60), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.as_written(pa.array(["skipped", *texts])[1:])
    tokenized = map(str.split, texts)
    words = [
        (doc_index, word)
        for doc_index, tokens in enumerate(tokenized)
        for word in tokens
    ]
    assert arrays.parent_indices(actual.counts).tolist() == [
        doc_index for doc_index, _ in words
    ]
    pairs = {
        (word, word_hash) for (_, word), word_hash in zip(words, actual.hashes.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len(set(actual.hashes.tolist()))
    )
    assert len(actual.distinct().hashes) == len(set(words))


def test_normalized_words_ignore_case_and_punctuation():
    actual = Words.normalized(pa.array(["“ÉTÉ”—it's 42!", "été it s 42"]))
    assert actual.hashes[:4].tolist() == actual.hashes[4:].tolist()


@settings(deadline=None, database=None)
@given(st.lists(HASH_STRATEGY, unique=True), st.lists(HASH_STRATEGY))
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    indices = arrays.KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def compute_group_sizes(batch, bounds):
        yield pa.record_batch(
            {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    df = spark.range(900).selectExpr("floor(sqrt(id)) AS key")
    with settings_in_force(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = collect_multiset(
            frames.map_groups(
                df, ["key"], compute_group_sizes, "key long, size long", 100
            )
        )
    assert actual == multiset(*((key, 2 * key + 1) for key in range(30)))


def test_saturated_bloom_filter_does_not_affect_results(documents, monkeypatch):
    monkeypatch.setattr(bloom, "_MOST_WORDS", 1)
    df = documents(map(str, range(200)))
    keys_df = frames.select_with_key(df.filter("doc_id < 30"))
    assert collect_multiset(frames.only(df, keys_df), "doc_id") == multiset(
        *zip(range(30))
    )
    assert collect_multiset(frames.anti_join_by_key(df, keys_df), "doc_id") == multiset(
        *zip(range(30, 200))
    )
