"""Tests comparing randomised SVD with exact SVD, and leak detection with brute-force search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payflow.llm import queries
from payflow.llm.decontamination import (
    LeakSearchConfig,
    longest_common_subsequence,
    with_leaks,
)
from payflow.llm.latent import PASSAGE_WORDS, right_singular_vectors
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    compute_exact_term_vectors,
    sample_mixed_words,
    count_passage_terms,
    generate_text,
    words,
)
from tests.support import collect_rows

ITEM_SCHEMA = "item_id long, text string"
TERM_LIST_STRATEGY = st.lists(st.integers(0, 4), max_size=80)


def collect_leaked_pairs(result_df):
    rows = collect_rows(result_df, "doc_id", "leaks")
    return {(doc_id, leak["item_id"]) for doc_id, leaks in rows for leak in leaks}


@settings(max_examples=100, deadline=None, database=None)
@given(TERM_LIST_STRATEGY, TERM_LIST_STRATEGY)
def test_longest_common_subsequence_matches_reference(item, text):
    row = [0] * (len(text) + 1)
    for item_term in item:
        prev_row, row = row, [0]
        for i, text_term in enumerate(text):
            row.append(
                prev_row[i] + 1
                if item_term == text_term
                else max(row[-1], prev_row[i + 1])
            )
    assert longest_common_subsequence(item, text) == row[-1]


def test_randomised_svd_finds_leading_singular_values(table):
    rng = np.random.default_rng(1)
    terms = rng.integers(0, 40, (500, PASSAGE_WORDS)) + 40 * rng.integers(
        0, 8, (500, 1)
    )
    idf = np.append(rng.uniform(1, 5, 320), 0).astype(np.float32)
    rows = [(row.astype(np.int32).tobytes(), 1.0) for row in terms]
    vectors = right_singular_vectors(
        table("terms binary, weight double", rows, files=3), idf, 8
    )

    matrix = np.stack([np.bincount(row, minlength=len(idf)) * idf for row in terms])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-4)
    expected = np.linalg.svd(matrix, compute_uv=False)[:8]
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(expected, rel=1e-3)


def test_svd_handles_long_weighted_texts_over_subset_of_large_vocabulary(table):
    rng = np.random.default_rng(2)
    texts = rng.integers(0, 40, (200, 64)) + 40 * rng.integers(0, 8, (200, 1))
    texts[rng.random(texts.shape) < 0.1] = -1
    term_id_map = rng.permutation(6000)[:321].astype(np.int32)
    term_id_map[::10] = -1
    idf = np.append(rng.uniform(1, 5, 6000), 0).astype(np.float32)
    weights = rng.uniform(0.5, 1, len(texts))
    rows = zip((text.astype(np.int32).tobytes() for text in texts), weights.tolist())
    terms_df = table("terms binary, weight double", [*rows, (b"", 1.0)], files=3)
    vectors = right_singular_vectors(terms_df, idf, 8, term_id_map)

    passages = np.vstack(
        [term_id_map[texts[:, start : start + PASSAGE_WORDS]] for start in (0, 16, 32)]
    )
    matrix = np.stack(
        [np.bincount(row[row >= 0], minlength=len(idf)) * idf for row in passages]
    )
    matrix *= (np.tile(weights, 3) / np.linalg.norm(matrix, axis=1))[:, None]
    expected = np.linalg.svd(matrix, compute_uv=False)[:8]
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(expected, rel=1e-3)


def test_cosine_similarity_matches_latent_space_fitted_on_all_passages(
    table, documents
):
    item = generate_text("item", 20)
    leaked_text = f"{item} {sample_mixed_words(item, 'leak', 12)}"
    terms = sorted(set(item.split()))
    texts = [leaked_text] + [
        sample_mixed_words(item, n % 400, 1600) for n in range(450)
    ]
    result_df = with_leaks(
        documents(texts), table(ITEM_SCHEMA, [(0, item)]), LeakSearchConfig(rank=12)
    )

    vectors = (
        count_passage_terms([leaked_text, item], terms)
        @ compute_exact_term_vectors(texts, item, terms)[:, :12]
    )
    doc_vector, item_vector = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    [leak] = dict(collect_rows(result_df, "doc_id", "leaks"))[0]
    assert leak["cosine"] == round(doc_vector @ item_vector, 3)


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(block_bytes=100_000),
        LeakSearchConfig(block_bytes=70_000, blocks_per_scan=2),
    ],
)
def test_detects_copies_and_paraphrases_without_false_positives(
    table, documents, search
):
    items = [generate_text(("item", n), 10 + n % 90) for n in range(500)]

    def pad_with_filler(seed, passage):
        return f"{generate_text((seed, 1), seed % 70)} {passage} {generate_text((seed, 2), seed % 30)}"

    def paraphrase_item(n):
        edited_words = replace_random_words(
            items[n], n, len(items[n].split()) // 5
        ).split()
        padded_words = [
            word if i % 7 else f"well, {word}" for i, word in enumerate(edited_words)
        ]
        return " ".join(padded_words).upper()

    def shuffle_item(n):
        return " ".join(
            sorted(items[n].split(), key=lambda word: random.Random(word).random())
        )

    texts = [
        pad_with_filler(n, items[n] if n % 2 else paraphrase_item(n))
        for n in range(500)
    ]
    texts += [pad_with_filler(n, shuffle_item(n)) for n in range(20, 90)] + [
        generate_text(n, 300) for n in range(200)
    ]
    leaked_pairs = collect_leaked_pairs(
        with_leaks(documents(texts), table(ITEM_SCHEMA, enumerate(items)), search)
    )
    assert (
        {(n, n) for n in range(1, 500, 2)}
        <= leaked_pairs
        <= {(n, n) for n in range(500)}
    )
    assert len(leaked_pairs) >= 495


def test_blocks_share_corpus_scans(spark, table, documents):
    items = [generate_text(n, 30) for n in range(20)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus_df = documents(items).mapInArrow(count_rows, DOCUMENT_SCHEMA)
    result_df = with_leaks(
        corpus_df,
        table(ITEM_SCHEMA, enumerate(items)),
        LeakSearchConfig(block_bytes=1500),
    )
    assert rows_read.value == 3 * len(items)
    assert collect_leaked_pairs(result_df) == {(n, n) for n in range(20)}


def test_loose_paraphrase_is_flagged_only_with_matching_answer(table, documents):
    question = words("question", 40)
    answer = "forty two"
    paraphrase = " ".join(
        "other" if i % 3 == 0 else word for i, word in enumerate(question)
    )
    benchmark_df = table(
        f"{ITEM_SCHEMA}, answer string", [(7, " ".join(question), answer)]
    )
    texts = [
        f"{paraphrase}? Forty-two.",
        f"{paraphrase}? Forty-one.",
        " ".join(words(1, 40_000) + question),
    ]
    assert collect_leaked_pairs(with_leaks(documents(texts), benchmark_df)) == {
        (0, 7),
        (2, 7),
    }


@pytest.mark.parametrize("items", [[], [(1, None), (2, ""), (3, "yes"), (None, "?")]])
def test_benchmark_without_usable_items_matches_nothing(table, documents, items):
    result_df = with_leaks(documents(["yes", None]), table(ITEM_SCHEMA, items))
    assert collect_rows(result_df, "contaminated") == [(False,), (False,)]


def test_query_matches_brute_force_substring_search(spark, data_root):
    data_dir = data_root / "sf0.01"

    def read_normalized_texts(table_name, id_column):
        rows = collect_rows(
            queries.read_table(spark, data_dir, table_name), id_column, "text"
        )
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    assert (
        expected
        and collect_leaked_pairs(queries.benchmark_leaks(spark, data_dir)) == expected
    )
