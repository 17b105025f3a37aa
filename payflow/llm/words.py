"""Vectorized tokenization of text batches into 64-bit word hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payflow.llm import arrays
from payflow.llm.arrays import CELL_BYTES, GOLDEN_RATIO_64

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# ASCII letters and digits, plus all non-ASCII bytes.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(CELL_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A flat array of word hashes for a batch of texts, with each text's offsets into it."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace and hash the raw bytes of each word."""
        data, bounds = arrays.unpack(texts)
        return cls._of_marked(data, bounds, ~arrays.isin_bytes(data, WHITE_SPACE))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercased alphanumeric runs. The texts must be valid strings."""
        data, bounds = arrays.unpack(pc.utf8_lower(texts))
        word_mask = arrays.isin_bytes(data, WORD_BYTES)
        # U+0080 to U+00BF and U+2000 to U+2FFF contain typographic spaces, quotes, dashes and symbols.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return cls._of_marked(data, bounds, word_mask)

    @classmethod
    def _of_marked(
        cls, data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        return cls(_hash_words(data, starts, lengths), starts.searchsorted(bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, size: int) -> Words:
        """Hash every ``size`` consecutive words. A shorter, non-empty text yields one shingle."""
        word_counts = self.counts
        # Zero-pad each text so that a short text's shingle does not overlap the next text.
        starts = self.bounds[:-1] + size * np.arange(len(word_counts))
        padded = np.zeros(len(self.hashes) + size * (len(word_counts) + 1), np.uint64)
        padded[arrays.concat_ranges(starts, word_counts)] = self.hashes
        hashes = padded[:-size].copy()
        for offset in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[offset : offset - size]
        shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        return Words(
            hashes[arrays.concat_ranges(starts, shingle_counts)],
            arrays.lengths_to_bounds(shingle_counts),
        )

    def distinct(self) -> Words:
        """Deduplicate the words within each text. Order is not guaranteed."""
        keep_mask = np.zeros(len(self.hashes), bool)
        order, run_starts, _ = self._equal_words()
        keep_mask[order[run_starts]] = True
        return Words(
            self.hashes[keep_mask], arrays.lengths_to_bounds(keep_mask)[self.bounds]
        )

    def repeated(self) -> np.ndarray:
        """Return a mask of the words that occur more than once in the same text."""
        order, _, run_lengths = self._equal_words()
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = (run_lengths > 1).repeat(run_lengths)
        return is_repeated

    def _equal_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = self.hashes + arrays.mix64(np.arange(len(self.counts))).repeat(
            self.counts
        )
        order = keys.argsort()
        return order, *arrays.find_runs(keys[order])


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in eight-byte cells; most words fit in a single cell."""
    cells = arrays.sliding_cells(data)

    def read_cells(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return cells[positions] & _LOW_BYTE_MASKS.take(
            np.minimum(remaining, CELL_BYTES)
        )

    hashes = read_cells(starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_word_idx = np.flatnonzero(lengths > CELL_BYTES)
    tail_counts = (lengths[long_word_idx] - 1) // CELL_BYTES
    offsets = arrays.concat_ranges(1, tail_counts) * CELL_BYTES
    word_idx = long_word_idx.repeat(tail_counts)
    tails = (
        read_cells(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        + offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_word_idx] += np.add.reduceat(
        arrays.mix64(tails), arrays.lengths_to_bounds(tail_counts)[:-1]
    )
    return arrays.mix64(hashes)
