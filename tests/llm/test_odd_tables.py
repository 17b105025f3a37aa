"""Contract tests for all operators: nulls, duplicates, empty tables and pass-through columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payflow.llm import (
    decontamination,
    encoding,
    near_duplicates,
    quality,
    repeats,
    sharding,
)
from payflow.llm.token_counts import with_token_counts
from payflow.llm.toxicity import ToxicityModel
from tests.llm.corpus import generate_text
from tests.support import collect_multiset, collect_rows

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_rank text_hash content count host rate row set_id words path gram a.b".split()
)
RESULT_COLUMNS = {
    "repeats": "kept_bytes",
    "quality": "kept",
    "token_counts": "n_tokens",
    "toxicity": "score",
    "licences": "licences",
    "leaks": "contaminated",
    "encoding": "token_ids",
    "shards": "slot",
    "classes": "n_links",
}


@pytest.fixture
def odd_documents(table):
    text = generate_text("odd").encode()
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (1, b"tie", "a"),
        (None, text, None),
        (2, None, ""),
    ]
    # The third row below deliberately contains invalid UTF-8.
    rows += [
        (None, None, None),
        (-(2**63), b"", "b"),
        (3, b"\xff\xc3 \xe2" + text + b"\xc2", "b"),
    ]
    docs_df = table("doc_id long, text binary, source string", rows, files=2)
    extra_columns = {
        name: F.create_map(F.lit("own"), F.lit(name)) for name in CONFLICTING_COLUMNS
    }
    return docs_df.withColumns({"text": F.col("text").cast("string")} | extra_columns)


@pytest.fixture
def apply(request, table):
    def score_toxicity(df):
        labels_df = table("doc_id long, toxic int", [(1, 1), (2, 0), (3, None)])
        return ToxicityModel.fit(df, labels_df).with_scores(df)

    def detect_leaks(df):
        items = [
            (None, generate_text("odd")),
            (1, generate_text("odd")),
            (1, generate_text("odd")),
            (2, None),
        ]
        return decontamination.with_leaks(df, table("item_id long, text string", items))

    return {
        "repeats": repeats.with_repeats,
        "quality": lambda df: quality.with_verdicts(quality.with_signals(df)),
        "token_counts": with_token_counts,
        "toxicity": score_toxicity,
        "licences": lambda df: request.getfixturevalue("licence_model").with_licences(
            df
        ),
        "leaks": detect_leaks,
        "encoding": encoding.with_token_ids,
        "shards": lambda df: sharding.with_shards(df, 3),
        "classes": near_duplicates.with_classes,
    }


@pytest.mark.parametrize(("name", "result_column"), RESULT_COLUMNS.items())
def test_preserves_all_input_rows_and_columns(
    odd_documents, apply, name, result_column
):
    result_df = apply[name](
        odd_documents.withColumn(result_column, F.lit(None).cast("date"))
    )
    input_columns = [
        "doc_id",
        F.hex("text"),
        "source",
        *(F.col(f"`{name}`")["own"] for name in CONFLICTING_COLUMNS),
    ]
    expected = collect_multiset(odd_documents, *input_columns, F.lit(True))
    assert (
        collect_multiset(result_df, *input_columns, F.isnotnull(result_column))
        == expected
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert not [column for column in result_df.columns if column.startswith("_")]


@pytest.mark.parametrize("name", RESULT_COLUMNS)
def test_empty_input_returns_no_rows(table, apply, name):
    assert not collect_rows(
        apply[name](table("doc_id long, text string, source string", []))
    )
