"""Test token counts, encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import functools
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from payflow.llm import queries
from payflow.llm.encoding import with_decoded_text, with_token_ids
from payflow.llm.piece_viterbi import PieceViterbi
from payflow.llm.token_counts import find_single_token_pieces, with_token_counts
from payflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import generate_text
from tests.support import multiset, collect_multiset, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces",
    "<s>special</s><unk><0x41>",
    "\x00\r\n\t;\r",
]
EDGE_CASE_TEXTS += [
    "梦ゼ벨 😀🧑‍🚀 \U0010ffff é",
    "a▁b",
    "=" * 250,
    "a" * 10**6,
    generate_text("long", 20_000),
]
EDGE_CASE_TEXTS += ["x" + " " * count + "y" for count in range(40)]
# Protobuf fields that modify a serialized model when appended to it.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"
UNREACHABLE_PIECE_PROTO = b"\x0a\x07\x0a\x05qzjxq"


@pytest.fixture(scope="module")
def viterbi(vocabulary):
    return PieceViterbi(vocabulary)


@pytest.fixture
def variant(vocabulary, tmp_path):
    def write_model(extra_fields: bytes) -> str:
        (tmp_path / "variant.model").write_bytes(vocabulary.model + extra_fields)
        return str(tmp_path / "variant.model")

    return write_model


def encode(vocabulary, viterbi, texts):
    distinct_words, word_indices, offsets = vocabulary.split(
        pa.array(texts, pa.string())
    )
    ids_per_word = viterbi.encode(distinct_words).take(word_indices).to_pylist()
    return [
        sum(ids_per_word[start:stop], []) for start, stop in itertools.pairwise(offsets)
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁aeinrst.-=\r\n"), max_size=8))
def test_encoding_matches_sentencepiece_on_arbitrary_text(
    vocabulary, viterbi, library, texts
):
    assert encode(vocabulary, viterbi, texts) == [
        library.encode(text) for text in texts
    ]


def test_encoding_matches_sentencepiece_on_random_piece_sequences(
    vocabulary, viterbi, library
):
    rng = random.Random(1)
    pieces = list(vocabulary.pieces)
    texts = pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(30_000)]
    assert encode(vocabulary, viterbi, texts) == library.encode(texts)


def generate_repetitive_texts():
    rng = random.Random(2)
    patterns = ["a", "ab", "the", "ing", "=", " ", "-", "é", "ha", "international"]
    texts = [
        prefix + pattern * 700 for prefix in ("", "x", "xyz") for pattern in patterns
    ]
    texts += [
        "".join(rng.choices("aeinrst", k=size)) for size in (255, 256, 511, 512, 20_000)
    ]
    return texts + [
        "".join(pattern * rng.randrange(600) for pattern in rng.choices(patterns, k=40))
    ]


def test_encodes_long_runs_without_sentencepiece_fallback(
    vocabulary, viterbi, library, monkeypatch
):
    expected = library.encode(generate_repetitive_texts())
    monkeypatch.delattr(SentencePieceProcessor, "encode")
    assert encode(vocabulary, viterbi, generate_repetitive_texts()) == expected


def test_windowing_preserves_unigram_viterbi_path(variant, monkeypatch):
    unigram = Vocabulary.load(variant(UNIGRAM_MODEL_PROTO))
    texts = [text[:3000] for text in generate_repetitive_texts()]
    windowed_ids = encode(unigram, PieceViterbi(unigram), texts)
    monkeypatch.setattr("payflow.llm.piece_viterbi._WINDOW", 4000)
    assert encode(unigram, PieceViterbi(unigram), texts) == windowed_ids


def test_unigram_encoding_finds_optimal_segmentation(variant, library):
    unigram = Vocabulary.load(variant(UNIGRAM_MODEL_PROTO))
    texts = generate_text(1, 500).split()

    @functools.cache
    def compute_best_score(text):
        prefixes = [
            text[:end]
            for end in range(1, len(text) + 1)
            if text[:end] in unigram.pieces
        ]
        suffix_scores = [
            compute_best_score(text.removeprefix(prefix)) for prefix in prefixes
        ]
        prefix_scores = [
            library.get_score(unigram.pieces[prefix]) for prefix in prefixes
        ]
        return max(map(sum, zip(prefix_scores, suffix_scores)), default=0)

    for text, ids in zip(texts, encode(unigram, PieceViterbi(unigram), texts)):
        assert library.decode(ids) == text
        assert sum(library.get_score(ids)) == compute_best_score(f" {text}")


def test_counts_encodes_and_decodes_edge_case_texts(documents, library):
    encoded_df = with_token_ids(with_token_counts(documents(EDGE_CASE_TEXTS)))
    actual = collect_rows(with_decoded_text(encoded_df.drop("text")).orderBy("doc_id"))
    for text, (_, n_tokens, ids, round_trips, decoded) in zip(
        EDGE_CASE_TEXTS, actual, strict=True
    ):
        assert ids == library.encode(text or "") and n_tokens == len(ids)
        assert decoded == library.decode(ids) == (text or "").replace("▁", " ")
        assert round_trips == (text != "a▁b")


def test_decodes_edge_case_token_ids(table, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    unk_text = library.decode([library.unk_id()])
    rows = [
        (None,),
        ([],),
        ([1, *word_ids, *word_ids, 2],),
        ([None, -1, 10**6],),
        ([lead_byte_id, *word_ids],),
    ]
    expected = multiset(("",), ("",), ("word word",), (unk_text * 3,), ("� word",))
    assert (
        collect_multiset(with_decoded_text(table("token_ids array<int>", rows)), "text")
        == expected
    )


def test_piece_unreachable_by_merges_is_not_a_single_token(documents, variant):
    model_path = variant(UNREACHABLE_PIECE_PROTO)
    modified_vocab = Vocabulary.load(model_path)
    assert set(modified_vocab.pieces) - set(
        find_single_token_pieces(modified_vocab)
    ) == {"qzjxq"}
    expected = SentencePieceProcessor(model_file=model_path).encode("1qzjxq")
    encoded_df = with_token_ids(
        with_token_counts(documents(["1qzjxq"]), model_path), model_path
    )
    assert collect_rows(encoded_df, "n_tokens", "token_ids") == [
        (len(expected), expected)
    ]


def test_rejects_model_that_normalizes_whitespace(variant):
    with pytest.raises(ValueError, match="squeezes spaces"):
        Vocabulary.load(variant(REMOVE_EXTRA_WHITESPACE_PROTO))


def test_token_queries_match_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        collect_rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    ids = dict(zip(texts, library.encode(list(texts.values()))))
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids[doc_id]), len(ids[doc_id]) > 4096)
        for doc_id in texts
    ]
    assert collect_multiset(queries.document_token_counts(spark, data_dir)) == multiset(
        *expected_counts
    )
    encoded_rows = sorted(collect_rows(queries.encoded_documents(spark, data_dir)))
    assert encoded_rows == [
        (doc_id, ids[doc_id], len(ids[doc_id]), True) for doc_id in sorted(texts)
    ]
