"""Test suffix arrays and substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import itertools

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payflow.llm import anchors, arrays, queries
from payflow.llm.repeats import remove_repeats, with_repeats
from payflow.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    compute_duplicate_byte_masks,
)
from tests.support import multiset, collect_multiset, collect_rows

SMALL_ALPHABET_BYTES_STRATEGY = st.lists(
    st.sampled_from(b"\x00ab\xff"), max_size=60
).map(bytes)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES_STRATEGY | st.binary(max_size=40), max_size=5))
@example([b"mississippi", b"", b"a" * 500, b"ab" * 200 + b"a", bytes(range(256))[::-1]])
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data, offsets = arrays.unpack(pa.array(texts, pa.binary()))
    expected = [
        start + position
        for start, text in zip(offsets, texts)
        for position in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def compute_expected_rows(rows, window=50):
    """Yield each row's document ID, removed spans and kept bytes, computed by brute force."""
    for (doc_id, text), mask in zip(rows, compute_duplicate_byte_masks(rows, window)):
        mask_runs = itertools.groupby(range(len(mask)), mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in mask_runs if is_duplicate]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip((text or "").encode(), mask)
            if not is_duplicate
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in duplicate_runs), kept_bytes


def assert_matches_brute_force(table, rows, window=50):
    result_df = with_repeats(table(DOCUMENT_SCHEMA, rows, files=3), window)
    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in collect_rows(
            result_df, "doc_id", "removed_spans", "kept_bytes"
        )
    ]
    assert multiset(*actual) == multiset(*compute_expected_rows(rows, window))


def test_removes_only_duplicates_of_at_least_50_bytes(documents):
    passage = "".join(f"{i:02d}" for i in range(25))
    texts = [
        f"<{passage}>",
        f"({passage})",
        f"[{passage[:49]}]",
        passage[:25],
        passage[25:],
    ]
    actual = dict(collect_rows(with_repeats(documents(texts)), "doc_id", "kept_bytes"))
    assert actual == {doc_id: text.encode() for doc_id, text in enumerate(texts)} | {
        1: b"()"
    }


@pytest.mark.parametrize("window", [8, 50])
def test_edge_case_documents_match_brute_force(table, window):
    first = generate_text("first")
    second = generate_text("second")
    long_text = generate_text("long", 30_000)
    rows = [(5, first), (5, first), (5, first + second), (-3, second)]
    rows += [(None, first), (None, "x" * 90)]
    rows += [
        (7, None),
        (8, ""),
        (9, generate_text("own") * 3),
        (10, long_text),
        (11, replace_random_words(long_text, 1, 200)),
    ]
    rows += [
        (12, "ab" * 20_000),
        (13, "ba" * 9_000),
        (14, "\x00" * 70),
        (15, "\x00" * 50 + "😀"),
    ]
    assert_matches_brute_force(table, rows, window)


def test_hot_passage_is_partitioned_and_matches_brute_force(table):
    hot_passage = generate_text("common", 40)
    texts = [
        (
            f"{generate_text(n % 97, 3)} {replace_random_words(hot_passage, n % 50, n % 2)} {generate_text(n, 3)}"
            if n % 3 == 0
            else generate_text(n, 12)
        )
        for n in range(3000)
    ]
    assert_matches_brute_force(table, list(enumerate(texts)))
    pieces_df = anchors.find_shared_pieces(table(DOCUMENT_SCHEMA, enumerate(texts)), 50)
    lane_counts_df = pieces_df.groupBy("lane").agg(
        F.countDistinct("doc_rank").alias("documents")
    )
    assert max(collect_rows(lane_counts_df, "documents"))[0] < 400


def test_find_shared_pieces_shuffles_texts_once(documents):
    pieces_df = anchors.find_shared_pieces(documents([generate_text(1)] * 2), 50)
    assert len(pieces_df.collect()) >= 2
    plan = (
        pieces_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 1 and plan.count("- Exchange") == 3


def test_remove_repeats_preserves_valid_utf8_and_drops_emptied_documents(documents):
    # The characters on each side differ by only one byte, so both span boundaries fall mid-character.
    shared = "x" + generate_text("shared", 20) + "x"
    texts = [f"aé{shared}éa", f"bũ{shared}èb", shared, None, ""]
    expected = multiset((0, texts[0]), (1, "bb"), (3, None), (4, ""))
    assert collect_multiset(remove_repeats(documents(texts))) == expected


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = []
    for doc_id, spans, kept_bytes in compute_expected_rows(rows):
        removed_size = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + removed_size, removed_size, len(spans), digest)
        )
    assert collect_multiset(queries.repeated_passages(spark, data_dir)) == multiset(
        *expected
    )
