"""Encode and decode SentencePiece token ids. Both are narrow transformations with no shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm import arrays, frames
from payflow.llm.piece_viterbi import PieceViterbi
from payflow.llm.vocabulary import CHUNK_BYTES, SPACE_MARK, Vocabulary


def with_token_ids(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, matching the SentencePiece library's output, and a ``round_trips`` flag.

    No BOS or EOS token is added, and strings like ``<s>`` are treated as plain text. Null and empty
    texts produce no ids. ``round_trips`` is true if the ids decode back to the text. It is false
    only when the text contains U+2581, which the model cannot distinguish from a space. Rows are
    encoded independently, so ties and duplicates do not affect the result.
    """
    vocabulary = Vocabulary.load(model_path)
    tokenizer_parts = (vocabulary, PieceViterbi(vocabulary), _Decoder(vocabulary))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_parts)
    encode_udf = frames.chunked_udf(
        lambda texts: _encode(texts, *tokenizer_broadcast.value),
        "token_ids array<int>, round_trips boolean",
        CHUNK_BYTES,
    )
    return frames.with_struct_fields(documents, encode_udf(frames.valid_text()))


def with_decoded_text(
    encoded_df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``.

    A null array is treated as empty, and BOS and EOS tokens are skipped. Null and out-of-vocabulary
    ids map to the unknown token. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(Vocabulary.load(model_path))
    ids = F.coalesce(F.col("token_ids").cast("array<long>"), F.array())
    decoded = frames.chunked_udf(decoder.decode, "binary")(ids)
    return encoded_df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        processor = vocabulary.pre_token_encoder()
        self._unknown = processor.unk_id()
        self._size = len(processor)

        def decode_token(token_id: int) -> bytes:
            if processor.is_byte(token_id):
                return bytes([int(processor.id_to_piece(token_id)[1:-1], 16)])
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                return processor.decode([token_id]).encode()
            return processor.id_to_piece(token_id).replace(SPACE_MARK, " ").encode()

        surfaces = [decode_token(token_id) for token_id in range(self._size)]
        first_token_surfaces = list(surfaces)
        for token_id in vocabulary.pieces.values() if vocabulary.adds_space else ():
            first_token_surfaces[token_id] = surfaces[token_id].removeprefix(b" ")
        # The second half is for a text's first non-empty token, with the dummy prefix space removed.
        self._surfaces = pa.array(surfaces + first_token_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in surfaces])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        bounds = arrays.lengths_to_bounds(pc.list_value_length(token_ids).to_numpy())
        empty_idx = np.flatnonzero(~self._visible[ids])
        ids = np.delete(ids, empty_idx)
        bounds = bounds - empty_idx.searchsorted(bounds)
        ids[bounds[:-1][np.diff(bounds) > 0]] += self._size
        return pc.binary_join(
            arrays.to_list_array(self._surfaces.take(ids), bounds), b""
        )


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, viterbi: PieceViterbi, decoder: _Decoder
) -> pa.Array:
    distinct_words, word_ids, bounds = vocabulary.split(texts)
    tokens_by_word = viterbi.encode(distinct_words).take(word_ids)
    token_ids = arrays.to_list_array(
        tokens_by_word.values, tokens_by_word.offsets.to_numpy()[bounds]
    )
    round_trips = pc.equal(decoder.decode(token_ids), texts.cast(pa.binary()))
    return arrays.to_struct_array(token_ids=token_ids, round_trips=round_trips)
