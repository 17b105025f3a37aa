"""Exact token counting without encoding most of the text.

Before the job runs, every vocabulary piece is encoded in isolation to find those that yield a
single token. A pre-token equal to one of these counts as one token, with no merging. The check is
needed because a piece can be in the vocabulary without being reachable through merges. Only the
remaining pre-tokens are encoded, once per distinct value per chunk.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from payflow.llm import arrays, frames
from payflow.llm.vocabulary import CHUNK_BYTES, Vocabulary


def with_token_counts(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the length of the SentencePiece library's encoding of the whole text.

    BOS and EOS tokens are not counted, and strings like ``<s>`` are ordinary text. Null and empty
    texts have zero tokens. Rows are counted independently, so ties and duplicates have no effect.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        _TokenCounter(Vocabulary.load(model_path))
    )
    count_udf = frames.chunked_udf(
        lambda texts: counter.value.count(texts), "long", CHUNK_BYTES
    )
    return documents.withColumn("n_tokens", count_udf(frames.valid_text()))


def find_single_token_pieces(vocabulary: Vocabulary) -> list[str]:
    """Return the pieces that encode to a single token in isolation."""
    encoded = vocabulary.pre_token_encoder().encode(
        list(vocabulary.pieces), num_threads=1
    )
    return [piece for piece, ids in zip(vocabulary.pieces, encoded) if len(ids) == 1]


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._whole_tokens = pa.array(find_single_token_pieces(vocabulary))

    @functools.cached_property
    def _encoder(self) -> SentencePieceProcessor:
        return self._vocabulary.pre_token_encoder()

    def count(self, texts: pa.Array) -> pa.Array:
        distinct, indices, bounds = self._vocabulary.split(texts)
        to_encode = pc.indices_nonzero(
            pc.invert(pc.is_in(distinct, self._whole_tokens))
        )
        token_counts = np.ones(len(distinct), np.int32)
        token_counts[to_encode.to_numpy()] = [
            len(ids)
            for chunk in frames.iter_chunks(distinct.take(to_encode), 1 << 16)
            for ids in self._encoder.encode(chunk.to_pylist(), num_threads=1)
        ]
        return pa.array(arrays.segment_sums(token_counts[indices], bounds))
