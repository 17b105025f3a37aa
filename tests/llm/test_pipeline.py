"""Tests for the corpus pipeline on synthetic documents with known outcomes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payflow import storage
from payflow.llm.latent import LatentSpace
from payflow.llm.words import Words
from tests.llm.corpus import (
    replace_random_words,
    compute_exact_term_vectors,
    sample_mixed_words,
    generate_text,
)
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL = generate_text("original", 300)
PASSAGE = generate_text("passage", 55)
ITEM = generate_text("item", 30)
TEXTS = {
    1: ORIGINAL,
    2: ORIGINAL,
    3: replace_random_words(ORIGINAL, 1, 2),
    4: f"{generate_text(4)} <{PASSAGE}>",
    5: f"({PASSAGE}) {generate_text(5)}",
    6: f"{generate_text(6)}\n{ITEM}",
    7: "too short",
    8: generate_text(8, 6) * 9,
    9: None,
    10: generate_text(10, 30_000),
    None: generate_text("nameless"),
}


def write_data_dir(table, folder, rows):
    table(SCHEMA, rows, files=2).write.parquet(f"{folder}/documents.parquet")
    table("item_id long, text string", [(0, ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_content(spark, table, tmp_path, library):
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in TEXTS.items()
    ]
    data_dir = write_data_dir(table, tmp_path, rows + rows[:1])
    conflicting_columns = dict.fromkeys(
        "kept class_id removed_spans leaks n_words".split(), F.lit("own")
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    remaining_texts, input_dtypes = dict(TEXTS), docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{7, 8, 9}, {2, 3}, set(), {6}]
    ):
        docs_df = storage.materialize(stage(spark, docs_df, data_dir))
        remaining_texts = {
            doc_id: text
            for doc_id, text in remaining_texts.items()
            if doc_id not in dropped_ids
        }
        if name == "repeated_passages":
            remaining_texts[5] = f"() {generate_text(5)}"
        expected = {
            (doc_id, text, None, None, len(text), *["own"] * 5)
            for doc_id, text in remaining_texts.items()
        }
        assert docs_df.dtypes == input_dtypes and set(collect_rows(docs_df)) == expected

    encoded_rows = collect_rows(
        corpus_pipeline.encode(spark, docs_df, data_dir), "doc_id", "token_ids"
    )
    assert len(encoded_rows) == len(remaining_texts)
    assert {
        doc_id: library.decode(token_ids) for doc_id, token_ids in encoded_rows
    } == remaining_texts


def test_decontamination_fits_latent_space_on_full_input(
    spark, table, tmp_path, monkeypatch
):
    original_fit, fit_calls = LatentSpace.fit, []

    def fit_and_record(corpus_df, hashes, *args):
        fit_calls.append((hashes, original_fit(corpus_df, hashes, *args)))
        return fit_calls[-1][1]

    monkeypatch.setattr(LatentSpace, "fit", fit_and_record)
    texts = [sample_mixed_words(ITEM, n, 1600) for n in range(400)] + [ITEM]
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)]
    data_dir = write_data_dir(table, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    decontaminated_df = dict(corpus_pipeline.STAGES)["decontamination"](
        spark, docs_df, data_dir
    )
    assert sorted(collect_rows(decontaminated_df, "doc_id")) == [
        (n,) for n in range(400)
    ]

    [(hashes, space)] = fit_calls
    word_by_hash = dict(zip(Words.normalized(pa.array([ITEM])).hashes, ITEM.split()))
    expected = compute_exact_term_vectors(
        texts, ITEM, [word_by_hash[word_hash] for word_hash in hashes]
    )
    signs = np.sign((space.term_vectors[:-1] * expected).sum(axis=0))
    assert space.term_vectors[:-1] * signs == pytest.approx(expected, abs=1e-3)


def test_empty_run_cleans_up_intermediate_outputs(spark, table, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(storage, "_shared_folder", lambda _: str(shared_dir))
    assert not collect_rows(
        corpus_pipeline.run(spark, write_data_dir(table, tmp_path, []))
    )
    assert [path.name.partition("-")[0] for path in shared_dir.iterdir()] == [
        "encoding"
    ]
