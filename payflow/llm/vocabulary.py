"""A SentencePiece model's pieces, and cutting text where none of them can reach across."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from payflow.llm import arrays

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Each distinct pre-token of this much text is worked on once.
CHUNK_BYTES = 6 << 20

# Field numbers and values of the model file's protocol buffer.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_KIND, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_ALGORITHM, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES, _MARKS_SPACES = 2, 3, 4, 5


class PreTokens(NamedTuple):
    """Texts as sequences of numbers into their distinct pre-tokens."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A model as tasks need it. ``pieces`` maps text, with real spaces, to ids."""

    model: bytes
    pieces: dict[str, int]
    is_bpe: bool
    adds_space: bool
    # For each two bytes read as one little-endian number: whether text may be cut between them.
    cuts: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file, by default ``DEFAULT_MODEL`` in the folder ``$TOKENIZER_DIR``.

        Only the submitting machine needs the file. It must be a BPE or unigram model with byte
        fallback that does not rewrite its input, as those of most language models are.
        """
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        library = SentencePieceProcessor(model_proto=model)
        sections = defaultdict(list)
        for number, section in _parse_protobuf_fields(model):
            sections[number].append(section)
        trainer = dict(_parse_protobuf_fields(b"".join(sections[_TRAINER])))
        normalizer = dict(_parse_protobuf_fields(b"".join(sections[_NORMALIZER])))
        kinds = [
            dict(_parse_protobuf_fields(entry)).get(_PIECE_KIND, _NORMAL)
            for entry in sections[_PIECE]
        ]
        pieces = {
            library.id_to_piece(number).replace(SPACE_MARK, " "): number
            for number, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        obstacles = {
            "is neither BPE nor unigram": algorithm not in (_UNIGRAM, _BPE),
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
            "normalises characters": normalizer.get(_CHARACTER_MAP),
            "squeezes spaces": normalizer.get(_SQUEEZES_SPACES, True),
            "does not mark spaces": not normalizer.get(_MARKS_SPACES, True),
            "has user-defined or unused pieces": {_USER_DEFINED, _UNUSED} & set(kinds),
            "has pieces with unknown characters": set("".join(pieces)) - set(pieces),
        }
        if found := [obstacle for obstacle, present in obstacles.items() if present]:
            raise ValueError(f"this SentencePiece model {' and '.join(found)}")
        adds_space = bool(normalizer.get(_ADDS_SPACE, True))
        return cls(
            model,
            pieces,
            algorithm == _BPE,
            adds_space,
            _find_safe_split_points(pieces),
        )

    def pre_token_encoder(self) -> SentencePieceProcessor:
        """The SentencePiece library, set to take text as it is, without putting a space first."""
        # A field appended to a protocol buffer overrides the earlier value.
        no_space = bytes([_NORMALIZER << 3 | 2, 2, _ADDS_SPACE << 3, False])
        return SentencePieceProcessor(model_proto=self.model + no_space)

    def split(self, texts: pa.Array) -> PreTokens:
        """Cut valid strings into pre-tokens, whose encodings add up to exactly that of the whole.

        They are mostly words with the spaces before them, and single digits and signs.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            spaced = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, spaced)
        data, bounds = arrays.unpack(texts)
        cut = np.empty(len(data) + 1, bool)
        cut[1:-1] = self.cuts[_byte_pairs(data)]
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        numbered = arrays.pack(data, starts, pa.string()).dictionary_encode()
        numbers = numbered.indices.to_numpy()
        return PreTokens(numbered.dictionary, numbers, starts.searchsorted(bounds))


def _find_safe_split_points(pieces: dict[str, int]) -> np.ndarray:
    """A cut before a character is safe if no piece holds the two bytes around it."""
    data, bounds = arrays.unpack(pa.array(list(pieces)))
    cuts = ~arrays.is_continuation_byte(np.arange(1 << 16) >> 8)
    cuts[np.delete(_byte_pairs(data), bounds[1:-1] - 1)] = False
    return cuts


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[1:].astype(np.uint16) << 8 | data[:-1]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer, for the settings that the library does not tell."""
    place = 0

    def varint() -> int:
        nonlocal place
        value = shift = 0
        while True:
            byte, place = message[place], place + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while place < len(message):
        number, wire_type = divmod(varint(), 8)
        if wire_type == 0:
            yield number, varint()
        else:
            size = varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            place += size
            yield number, message[place - size : place]
