"""Test text deobfuscation and toxicity scoring on unseen texts."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payflow.llm import queries
from payflow.llm.deobfuscation import with_restored_text
from payflow.llm.toxicity import ToxicityModel
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic test data: mild insults and their obfuscated variants.
INSULTS = ["idiot", "loser", "moron", "stupid"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "!d!ot": "idiot",
    "1o$3r!": "loser!",
    "m*ron": "moron",
    "i d i o t": "idiot",
    "m.o.r.o.n.": "moron.",
    "s-t-u-p-1-d": "stupid",
    "stuuuuupiiid": "stupid",
    "m000r0n": "moron",
    "l 0 s 3 r": "loser",
    "mo\u200bron": "moron",
}


def generate_toxic_text(seed, *insults):
    return " ".join(
        f"{generate_text((seed, i), 15)} {word}" for i, word in enumerate(insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            (n, generate_text(n), 0)
            if n % 5
            else (n, generate_toxic_text(n, INSULTS[n % 4], INSULTS[n % 3]), 1)
        )
        for n in range(600)
    ]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return ToxicityModel.fit(train_df, train_df)


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATED_INSULTS.items())
def test_restores_obfuscated_words(model, disguised, plain):
    restored = model.characters.restore(
        pa.array([disguised, f"Bace {disguised}\ndifo"])
    )
    assert restored.to_pylist() == [plain, f"Bace {plain}\ndifo"]


def test_deobfuscation_leaves_plain_text_unchanged(model, documents):
    texts = [generate_text("new", 500), "", "é" + "aé" * 900]
    texts.append("In 2024, 3.50 € (15%)!!! Bace! DIFO!! guha$$$")
    for _, text, restored in collect_rows(
        with_restored_text(documents(texts), model.characters)
    ):
        assert restored == text


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ai1!$ .*é\n"), min_size=1, max_size=5))
def test_deobfuscation_is_independent_of_batching(model, texts):
    unbatched = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == unbatched


def test_detects_obfuscated_insults_in_short_and_long_texts(model, documents):
    insult_pairs = {
        word: "l0ser" if plain == "idiot" else "1diot"
        for word, plain in OBFUSCATED_INSULTS.items()
    }
    toxic_texts = [
        generate_toxic_text(first, first, second)
        for first, second in insult_pairs.items()
    ]
    toxic_texts.append(generate_text("long", 50_000) + " you s t u p i d m0r0n")
    clean_texts = [
        None,
        "",
        generate_text("long", 50_000),
        *(generate_text(("clean", n)) for n in range(100)),
    ]
    scores = dict(
        collect_rows(
            model.with_scores(documents(toxic_texts + clean_texts)), "text", "score"
        )
    )
    assert all(0.5 < scores[text] <= 1 for text in toxic_texts)
    assert all(0 <= scores[text] < 0.5 for text in clean_texts)


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([(None, 1), (0, None), (99, 1)], 0.5, 0.5), ([(0, 0), (0, 1), (1, 1)], 0.8, 1)],
)
def test_scores_are_defined_with_insufficient_labels(table, labels, low, high):
    df = table(DOCUMENT_SCHEMA, [(0, "a b"), (1, None), (None, "c")])
    scored_df = ToxicityModel.fit(df, table(LABEL_SCHEMA, labels)).with_scores(df)
    assert all(low <= score <= high for (score,) in collect_rows(scored_df, "score"))


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels = dict(collect_rows(labels_df, "doc_id", "toxic"))
    predictions = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in predictions
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert sum(correct) >= 0.93 * len(correct)

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, held_out, _, _ in predictions if held_out]
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert sorted(collect_rows(queries.toxicity_scores(spark, tmp_path))) == sorted(
        predictions
    )
