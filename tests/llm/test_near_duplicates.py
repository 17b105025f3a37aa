"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payflow.llm import chosen_path, queries
from payflow.llm.chosen_path import ChosenPath
from payflow.llm.components import connected_components
from payflow.llm.links import LinkCounter, assign_home_groups
from payflow.llm.near_duplicates import drop_near_duplicates, with_classes
from payflow.llm.words import Words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    compute_similarity_clusters,
    words,
)
from tests.support import multiset, collect_multiset, collect_rows


@pytest.fixture(scope="module")
def tangled():
    """Return texts (many variants, a chain, a shared passage, pairs, edge cases) and clusters."""
    base_text = generate_text("hot", 150)
    chain_words = words("drift", 400)
    passage = generate_text("passage", 60)
    texts = [replace_random_words(base_text, n, n % 4) for n in range(420)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 10)]
    texts += [f"{passage} {generate_text(n, 40)}" for n in range(400)]
    texts += [
        replace_random_words(generate_text(f"pair{n // 2}", 100), n, n // 2 % 3)
        for n in range(120)
    ]
    texts += [None, "", "", " \n", "two words", "two\twords ", "two", "Two words"]
    texts += [
        generate_text("long", 20_000),
        replace_random_words(generate_text("long", 20_000), 1, 100),
    ]
    random.Random(1).shuffle(texts)
    return texts, compute_similarity_clusters(texts)


def test_clusters_and_link_counts_match_brute_force(documents, tangled):
    texts, expected = tangled
    assert collect_multiset(
        with_classes(documents(texts)), "doc_id", "class_id", "n_links"
    ) == multiset(*expected)


def test_keeps_first_document_per_cluster_with_fully_distributed_splits(
    documents, tangled, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_MOST_SETS_IN_TASK", ChosenPath.small_bucket)
    texts, expected = tangled
    retained_ids = collect_multiset(drop_near_duplicates(documents(texts)), "doc_id")
    assert retained_ids == multiset(*{(cluster_id,) for _, cluster_id, _ in expected})


def test_links_pairs_at_threshold_but_never_below(documents):
    def make_pair(seed, shared_shingles):
        unique_words = [f"{word}{i}" for i, word in enumerate(words(seed, 104))]
        return [" ".join(unique_words), " ".join(unique_words[: shared_shingles + 4])]

    texts = [
        text
        for seed in range(1200)
        for text in make_pair(seed, 80 if seed < 1000 else 79)
    ]
    link_counts = dict(
        collect_rows(with_classes(documents(texts)), "doc_id", "n_links")
    )
    assert sum(link_counts[doc_id] for doc_id in range(2000)) >= 0.997 * 2000
    assert not any(link_counts[doc_id] for doc_id in range(2000, 2400))


def test_keeps_one_row_per_cluster(table):
    text = generate_text("text", 200)
    other_text = generate_text("other")
    null_id_text = generate_text("nameless")
    rows = [
        (4, text),
        (4, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (9, other_text),
        (2, None),
    ]
    rows += [(3, None), (None, null_id_text), (None, null_id_text)]
    expected = multiset(
        (4, text), (9, other_text), (2, None), (3, None), (None, null_id_text)
    )
    assert (
        collect_multiset(drop_near_duplicates(table(DOCUMENT_SCHEMA, rows, files=2)))
        == expected
    )


@pytest.mark.parametrize(("most_edits", "classes_only"), [(1, False), (5, True)])
def test_large_near_duplicate_group_skips_tile_comparisons(
    table, most_edits, classes_only
):
    original = generate_text("original", 300)
    rows = [
        (n, 2, replace_random_words(original, n, most_edits if n % 2 else 1).encode())
        for n in range(300)
    ]
    texts_df = table("set_id long, copies long, content binary", rows)
    groups_df = texts_df.select(
        F.lit(1).alias("path"), F.lit(0).alias("first_set"), "set_id"
    )
    counter = LinkCounter(0.8, 5, classes_only, tile_sets=32)
    links_df = counter.count(
        groups_df, texts_df.join(assign_home_groups(groups_df), "set_id")
    )
    assert collect_multiset(links_df) == multiset(
        *((n, 2 * 299, 0) for n in range(300))
    )


@pytest.mark.parametrize(
    "sets_in_task", [400, 4096], ids=["split_by_spark", "split_in_tasks"]
)
def test_shared_passage_alone_produces_no_candidate_groups(
    table, monkeypatch, sets_in_task
):
    monkeypatch.setattr(chosen_path, "_MOST_SETS_IN_TASK", sets_in_task)
    texts = pa.array(
        [f"{generate_text('passage', 50)} {generate_text(n, 50)}" for n in range(1000)]
    )
    tokens = chosen_path.embed(Words.as_written(texts).shingles(5))
    sets_df = table("set_id long, tokens array<int>", enumerate(tokens.tolist()))
    assert ChosenPath().groups(sets_df).isEmpty()


def make_overlapping_tokens(num_sets, common):
    """Generate sets with a shared token at `common` random positions and unique ones elsewhere."""
    unique_tokens = 1 + np.arange(
        num_sets * chosen_path.NUM_TOKENS, dtype=np.int32
    ).reshape(num_sets, -1)
    rng = np.random.default_rng(0)
    return np.where(
        rng.random(unique_tokens.shape).argsort() < common,
        0,
        rng.permuted(unique_tokens),
    )


def test_large_bucket_similarity_uses_all_sets(table, monkeypatch):
    monkeypatch.setattr(chosen_path, "_MOST_SETS_IN_TASK", 100)
    tokens = make_overlapping_tokens(400, common=96)
    sets_df = table("set_id long, tokens array<int>", enumerate(tokens.tolist()))
    assert ChosenPath().groups(sets_df).count() == 0


def test_task_local_bucket_similarity_uses_all_pairs():
    duplicated_tokens = np.tile(make_overlapping_tokens(100, common=0), (2, 1))
    levels = ChosenPath()._search(
        duplicated_tokens, np.arange(200), np.zeros(200, np.uint64)
    )
    pairs = np.sort(np.hstack(list(levels)), axis=0)
    assert set(zip(*pairs.tolist())) == {(n, n + 100) for n in range(100)}


def test_mean_shared_tokens_matches_pairwise_mean(table):
    rng = np.random.default_rng(0)
    values = np.array([-(2**31), -1, 0, 2**31 - 1], np.int32)
    buckets = {
        size: rng.choice(values, (size, chosen_path.NUM_TOKENS)) for size in (2, 3, 90)
    }
    expected = {
        path: np.mean(
            [sum(left == right) for left, right in itertools.combinations(tokens, 2)]
        )
        for path, tokens in buckets.items()
    }
    rows = [
        (path, signature)
        for path, tokens in buckets.items()
        for signature in tokens.tolist()
    ]
    members_df = table("path long, tokens array<int>", rows, files=3)
    assert (
        dict(collect_rows(chosen_path._mean_shared_tokens_by_path(members_df)))
        == expected
    )
    assert {
        path: chosen_path._mean_shared_tokens(tokens)
        for path, tokens in buckets.items()
    } == expected


def test_miss_probability_increases_with_depth_and_decreases_with_repetitions():
    search = ChosenPath()
    assert search.miss_chance([1]) == pytest.approx(
        0.75 * 0.2 + 0.25 * 0.2**2, abs=0.001
    )
    assert (
        search.miss_chance([2] * 8)
        < search.miss_chance([2] * 4)
        < search.miss_chance([9] * 4)
    )


@pytest.mark.parametrize("edges_in_task", [0, 100])
def test_chain_and_star_graphs_each_form_one_component(table, edges_in_task):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(500, 500)]
    )
    edges_df = table("one long, other long", edges)
    labels = dict(collect_rows(connected_components(edges_df, edges_in_task)))
    components = (range(61), range(100, 400), [500])
    assert [len({labels[node] for node in component}) for component in components] == [
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 3


def test_query_matches_brute_force_on_stored_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sorted(
        collect_rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    ids, texts = zip(*rows)
    expected = [
        (ids[n], ids[root], n_links)
        for n, root, n_links in compute_similarity_clusters(texts)
    ]
    assert collect_multiset(
        queries.near_duplicate_classes(spark, data_dir)
    ) == multiset(*expected)
