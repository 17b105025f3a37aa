"""Scoring how likely a text is toxic, after undoing what was done to hide it.

Texts are first restored by ``deobfuscation``. A word's evidence is then how far the share of toxic
texts among those that hold it is surely above the usual share. A text is described by its three
most telling words, so a few insults weigh the same in a long text as in a short one, and a logistic
regression turns these into a probability. It is fitted on evidence from which each text's own label
is left out, or it would trust words that are telling only by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.llm import arrays, frames
from payflow.llm.arrays import KeyIndex
from payflow.llm.deobfuscation import CHUNK_BYTES, CharacterModel
from payflow.llm.words import Words

MAX_TRAINING_ROWS = 200_000
MAX_LEXICON_WORDS = 200_000

_TOP_K_WORDS = 3
# Evidence is a Wilson lower bound, this many standard errors below the observed share.
_WILSON_Z_SCORE = 3.0
_RIDGE_PENALTY = 0.02
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Lexicon:
    """For each telling word, how many training texts hold it and how many of those are toxic."""

    words: KeyIndex
    texts: np.ndarray
    toxic_texts: np.ndarray
    usual_share: float

    def describe(
        self, words: Words, own_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """The evidence of each text's most telling different words, strongest first.

        Training texts come with their labels, which are taken out of the counts.
        """
        entries = self.words.find(words.hashes)
        found = np.flatnonzero(entries >= 0)
        text = words.bounds.searchsorted(found, "right") - 1
        text, entry = np.divmod(np.unique(text << 32 | entries[found]), 1 << 32)
        texts = self.texts[entry]
        toxic = self.toxic_texts[entry]
        if own_labels is not None:
            texts, toxic = texts - 1, toxic - own_labels[text]
        evidence = _wilson_lower_bound(toxic, np.maximum(texts, 1)) - self.usual_share

        order = np.lexsort((-evidence, text))
        rank = arrays.concat_ranges(0, arrays.find_runs(text)[1])
        best = order[rank < _TOP_K_WORDS]
        rank = rank[rank < _TOP_K_WORDS]
        features = np.zeros((len(words.counts), _TOP_K_WORDS))
        features[text[best], rank] = np.maximum(evidence[best], 0)
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A character model to restore texts, a lexicon, and the regression's intercept and slopes."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> ToxicityModel:
        """Learn the character model from all documents, and the rest from ``labels``.

        These have ``doc_id`` and ``toxic``. Of more than ``max_training_rows``, a sample by hash is
        used. Labels with a null are ignored, and a document with several is toxic if one says so.
        Without any label every score is one half, and with one kind of label near that kind.
        """
        characters = CharacterModel.fit(documents)
        restored_words = frames.chunked_udf(
            partial(_pack_word_hashes, characters), "binary", CHUNK_BYTES
        )
        with storage.scratch_space(documents.sparkSession):
            sample = frames.materialize(_sample(labels, max_training_rows), "labels")
            labelled = documents.select("doc_id", "text").join(
                F.broadcast(sample), "doc_id"
            )
            words = restored_words(frames.valid_text()).alias("words")
            examples = frames.materialize(labelled.select("toxic", words), "examples")
            lexicon = _learn_lexicon(examples, max_lexicon_words)
            return cls(characters, lexicon, _calibrate(examples, lexicon))

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1. It depends on the text alone, so equal texts score the same.

        A null or empty text scores like any other without a telling word.
        """
        model = documents.sparkSession.sparkContext.broadcast(self)
        score = frames.chunked_udf(
            lambda texts: model.value.score(texts), "double", CHUNK_BYTES
        )
        return documents.withColumn("score", score(frames.valid_text()))

    def score(self, texts: pa.Array) -> pa.Array:
        """The probability that each valid string is toxic."""
        features = self.lexicon.describe(
            Words.normalized(self.characters.restore(texts))
        )
        return pa.array(
            _logistic(self.weights[0] + (features * self.weights[1:]).sum(axis=1))
        )


def _sample(labels: DataFrame, max_rows: int) -> DataFrame:
    known = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    known = known.dropna()
    drawn = known.filter(frames.in_sample(max_rows / max(known.count(), 1), "doc_id"))
    drawn = drawn.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return drawn.orderBy(F.xxhash64("doc_id")).limit(max_rows)


def _pack_word_hashes(characters: CharacterModel, texts: pa.Array) -> pa.Array:
    words = Words.normalized(characters.restore(texts)).distinct()
    return arrays.pack(words.hashes, words.bounds)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    for batch in batches:
        yield Words(*arrays.unpack(batch["words"], np.uint64)), batch[
            "toxic"
        ].to_numpy()


def _learn_lexicon(examples: DataFrame, max_words: int) -> Lexicon:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, labels in _unpack_batches(batches):
            hashes = words.hashes.view(np.int64)
            everywhere = np.sort(hashes)
            in_toxic = np.sort(hashes[labels.repeat(words.counts) > 0])
            first, texts = arrays.find_runs(everywhere)
            toxic = np.bincount(
                everywhere[first].searchsorted(in_toxic), minlength=len(first)
            )
            yield pa.record_batch(
                {"word": everywhere[first], "texts": texts, "toxic": toxic}
            )

    usual_share = examples.agg(F.avg("toxic")).first()[0] or 0.0
    counts = examples.mapInArrow(count, "word long, texts long, toxic long").groupBy(
        "word"
    )
    counts = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    share = _wilson_lower_bound(F.col("toxic"), F.col("texts"))
    telling = counts.filter((F.col("toxic") > 1) & (share > usual_share))
    telling = telling.orderBy(share.desc(), "word").limit(max_words)
    words, texts, toxic = (column.to_numpy() for column in telling.toArrow().columns)
    return Lexicon(KeyIndex(words.view(np.uint64)), texts, toxic, usual_share)


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit the regression on a grid of hundredths, which has a bounded number of cells."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, labels in _unpack_batches(batches):
            percents = np.rint(100 * lexicon.describe(words, labels)).astype(np.uint8)
            cells = arrays.pack(
                percents.ravel(), _TOP_K_WORDS * np.arange(len(labels) + 1)
            )
            yield pa.record_batch({"cell": cells, "toxic": labels})

    cells = examples.mapInArrow(describe, "cell binary, toxic int").groupBy("cell")
    cells, texts, toxic = (
        cells.agg(F.count("*"), F.sum("toxic")).toArrow().sort_by("cell").columns
    )
    features = arrays.unpack(cells)[0].reshape(-1, _TOP_K_WORDS) / 100
    design = np.column_stack([np.ones(len(features)), features])
    texts = texts.to_numpy()
    toxic = toxic.to_numpy()
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        chance = _logistic(design @ weights)
        slope = design.T @ (toxic - texts * chance) - _RIDGE_PENALTY * weights
        curvature = design.T * (texts * chance * (1 - chance)) @ design
        step = np.linalg.solve(curvature + _RIDGE_PENALTY * np.eye(len(weights)), slope)
        weights += step / max(1.0, np.abs(step).max() / 5)
    return weights


def _wilson_lower_bound(toxic, texts):
    """The Wilson lower bound of a share, for arrays and for columns."""
    spread = (toxic * (texts - toxic) / texts + _WILSON_Z_SCORE**2 / 4) ** 0.5
    return (toxic + _WILSON_Z_SCORE**2 / 2 - _WILSON_Z_SCORE * spread) / (
        texts + _WILSON_Z_SCORE**2
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
