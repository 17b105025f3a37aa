"""Restore words obfuscated with leetspeak, separators or repeated characters.

Obfuscation is modelled as a noisy channel. Each observed character is a step in a lattice whose
edges are its possible originals: the character itself, a look-alike letter, or nothing. Viterbi
decoding finds the most likely path under the channel model and a character n-gram model of the
corpus. The ambiguous words in a chunk are deduplicated and decoded together in a vectorized search.
All other words have a single path and are left unchanged.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payflow.llm import arrays, frames
from payflow.llm.words import WHITE_SPACE, WORD_BYTES

CHUNK_BYTES = 4 << 20
# Maps each leetspeak character to the letters it can represent.
LOOK_ALIKES = {
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Separators inserted between the letters of a word. The last one is the zero-width space.
SEPARATOR_CHARS = " *-._~\u200b"

# Log probabilities of the channel's edits. Double letters are common in real words; triples are rare.
_SUBSTITUTED = -1.5
_SPACED = -1.0
_DOUBLED = -7.0
_STRETCHED = -0.3

# A 4-gram model over 32 symbols: a word boundary, a to z, and five buckets for other letters.
_SYMBOL_BITS, _ORDER = 5, 4
_SYMBOLS = 1 << _SYMBOL_BITS
_CONTEXTS = 1 << _SYMBOL_BITS * (_ORDER - 1)
_BOUNDARY, _NOTHING = 0, -1
_BACKOFF_WEIGHT = 4.0
_MAX_SEGMENT_BYTES = 256
# Characters outside the Basic Multilingual Plane are treated as neither letters nor look-alikes.
_SYMBOL_TABLE_SIZE = 1 << 16


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model: each symbol's log probability given the previous three in its word."""

    log_chances: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> CharacterModel:
        """Fit the model on the corpus's unobfuscated words. The table always has 2 ** 20 entries."""
        texts_df = documents.select(frames.valid_text().alias("text"))
        counts_df = (
            texts_df.mapInArrow(_count_grams, "gram long, n long")
            .groupBy("gram")
            .sum("n")
        )
        ngrams, frequencies = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.bincount(ngrams, frequencies, _CONTEXTS * _SYMBOLS).reshape(
            [_SYMBOLS] * _ORDER
        )
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for num_summed_axes in reversed(range(_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(num_summed_axes)))
            context_counts = ngram_counts.sum(axis=-1, keepdims=True)
            probs = (ngram_counts + _BACKOFF_WEIGHT * probs) / (
                context_counts + _BACKOFF_WEIGHT
            )
        probs.flat[_BOUNDARY] = 1
        return cls(np.log(probs).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text. Inputs must be valid strings."""
        segments, segment_ids, bounds = _split_segments(texts)
        observed = _Observations.of(segments)
        ambiguous_ids = np.flatnonzero(
            arrays.segment_counts(observed.doubtful, observed.bounds)
        )
        output_idx = np.arange(len(segments))
        output_idx[ambiguous_ids] = len(segments) + np.arange(len(ambiguous_ids))
        decoded = map(
            self._decode,
            map(_Observations.of, frames.iter_chunks(segments.take(ambiguous_ids))),
        )
        data, starts = arrays.unpack(
            pa.concat_arrays([segments, *decoded]).take(output_idx[segment_ids])
        )
        return arrays.pack(data, starts[bounds], pa.string())

    def _decode(self, observed: _Observations) -> pa.Array:
        """Run Viterbi decoding. Each state is a (segment, n-gram context) pair."""
        edge_bounds, emitted, edge_log_probs = observed.lattice()
        symbols = np.where(emitted == _NOTHING, _NOTHING, _to_symbols(emitted))
        positions = observed.bounds[:-1]
        ends = observed.bounds[1:]
        contexts = np.zeros(len(positions), np.int64)
        scores = np.zeros(len(positions))
        nodes, history = np.arange(len(positions)), []
        while len(positions):
            edge_counts = edge_bounds[positions + 1] - edge_bounds[positions]
            source = arrays.parent_indices(edge_counts)
            edge = arrays.concat_ranges(edge_bounds[positions], edge_counts)
            context, symbol = contexts[source], symbols[edge]
            ngram = context << _SYMBOL_BITS | np.maximum(symbol, _BOUNDARY)
            is_deletion = symbol == _NOTHING
            is_last = (positions + 1 == ends)[source]
            context = np.where(
                is_deletion, context, ngram % _CONTEXTS * (symbol != _BOUNDARY)
            )
            score = (
                scores[source]
                + edge_log_probs[edge]
                + self.log_chances[ngram] * ~is_deletion
            )
            score += self.log_chances[context << _SYMBOL_BITS] * is_last

            state = positions[source] * _CONTEXTS + context * ~is_last
            best = _argmax_by_state(state, score)
            history.append(
                (edge[best], nodes[source[best]], np.flatnonzero(is_last[best]))
            )
            nodes = np.flatnonzero(~is_last[best])
            active = best[nodes]
            positions = positions[source[active]] + 1
            ends = ends[source[active]]
            contexts, scores = context[active], score[active]

        path_edges = np.zeros(len(emitted), bool)
        for edges, backpointers, final_nodes in reversed(history):
            nodes = np.concatenate([nodes, final_nodes])
            path_edges[edges[nodes]] = True
            nodes = backpointers[nodes]
        path_edges = np.flatnonzero(path_edges & (emitted != _NOTHING))
        bounds = path_edges.searchsorted(edge_bounds[observed.bounds])
        return arrays.from_code_points(emitted[path_edges], bounds)


def with_restored_text(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored_text``. Restored letters are lowercase, and null text becomes an empty string."""
    restore_udf = frames.chunked_udf(model.restore, "string", CHUNK_BYTES)
    return documents.withColumn("restored_text", restore_udf(frames.valid_text()))


class _Observations(NamedTuple):
    """Code points of text segments, with masks for the edits that may have produced each one."""

    characters: np.ndarray
    bounds: np.ndarray
    substituted: np.ndarray
    spaced: np.ndarray
    repeated: np.ndarray
    stretched: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array) -> _Observations:
        characters, bounds = arrays.to_code_points(segments)
        code_points = characters.astype(np.int64)

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[bounds[:-1]] = 0
            return shifted

        def lead(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[bounds[1:] - 1] = 0
            return shifted

        def is_in(charset) -> np.ndarray:
            lookup = np.zeros(_SYMBOL_TABLE_SIZE, bool)
            lookup[[ord(char) for char in charset]] = True
            return lookup.take(code_points, mode="clip")

        is_letter = _to_symbols(code_points) != _BOUNDARY
        is_look_alike = is_in(LOOK_ALIKES)
        segment_has_letter = (
            arrays.segment_counts(~is_letter, bounds) < np.diff(bounds)
        ).repeat(np.diff(bounds))
        lowercased = characters | (is_letter & (characters < 0x80)) * np.uint32(0x20)
        equals_previous = lowercased == lag(lowercased)
        stretched = equals_previous & (lag(equals_previous) | lead(equals_previous))
        in_word = is_letter | is_look_alike
        spaced = (
            is_in(SEPARATOR_CHARS) & lag(in_word) & lead(in_word) & segment_has_letter
        )
        # Treat marks at a word boundary, or in runs of three or more, as punctuation, not letters.
        at_boundary = is_in("!*+|") & ~(lag(in_word | spaced) & lead(in_word | spaced))
        at_boundary &= ~(is_in("!|") & lead(is_letter))
        is_punctuation = (
            at_boundary
            | stretched
            | lead(stretched)
            | lead(at_boundary & equals_previous)
        )
        is_punctuation &= is_look_alike & ~is_in(string.digits)
        substituted = is_look_alike & segment_has_letter & ~is_punctuation
        repeated = equals_previous & (is_letter | substituted)
        spaced &= ~is_punctuation
        return cls(
            characters, bounds, substituted, spaced, repeated, repeated & stretched
        )

    @property
    def doubtful(self) -> np.ndarray:
        """Mask of ambiguous characters, i.e. those with more than one lattice edge."""
        return self.substituted | self.spaced | self.repeated

    def lattice(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-character edge bounds and each edge's emitted code point and log probability."""
        all_positions = np.arange(len(self.characters))
        spaced = np.flatnonzero(self.spaced)
        repeated = np.flatnonzero(self.repeated)
        edges = [
            (all_positions, self.characters.astype(np.int64), 0.0),
            (spaced, _NOTHING, _SPACED),
            (
                repeated,
                _NOTHING,
                np.where(self.stretched[repeated], _STRETCHED, _DOUBLED),
            ),
        ]
        substituted = np.flatnonzero(self.substituted)
        for look_alike, letters in LOOK_ALIKES.items():
            matches = substituted[self.characters[substituted] == ord(look_alike)]
            edges += [(matches, ord(letter), _SUBSTITUTED) for letter in letters]
        columns = zip(*(np.broadcast_arrays(*edge) for edge in edges))
        positions, emitted, log_probs = map(np.concatenate, columns)
        order = positions.argsort(kind="stable")
        return (
            arrays.lengths_to_bounds(np.bincount(positions)),
            emitted[order],
            log_probs[order],
        )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each word, keeping runs of three or more single letters together.

    Returns the distinct segments, the segment id of each occurrence, and each text's bounds.
    """
    data, bounds = arrays.unpack(texts)
    is_space = arrays.isin_bytes(data, WHITE_SPACE)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_space[:-1] & ~is_space[1:]

    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[bounds] = True
    in_word = arrays.isin_bytes(data, WORD_BYTES)
    is_single = arrays.isin_bytes(data, WORD_BYTES + "".join(LOOK_ALIKES).encode())
    is_single[1:] &= ~in_word[:-1] | is_text_boundary[1:-1]
    is_single[:-1] &= ~in_word[1:] | is_text_boundary[1:-1]
    pair_ends = (
        np.flatnonzero(is_single[2:] & (data[1:-1] == ord(" ")) & is_single[:-2]) + 2
    )
    overlapping = np.flatnonzero(np.diff(pair_ends) == 2)
    is_split[pair_ends[overlapping]] = is_split[pair_ends[overlapping + 1]] = False

    starts = np.flatnonzero(is_split | is_text_boundary)
    extra_split_counts = (np.diff(starts) - 1) // _MAX_SEGMENT_BYTES
    if extra_split_counts.any():
        extra_starts = (
            starts[:-1].repeat(extra_split_counts)
            + arrays.concat_ranges(1, extra_split_counts) * _MAX_SEGMENT_BYTES
        )
        while (
            is_continuation := arrays.is_continuation_byte(data[extra_starts])
        ).any():
            extra_starts -= is_continuation
        starts = np.sort(np.concatenate([starts, extra_starts]))
    encoded = arrays.pack(data, starts, pa.string()).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), starts.searchsorted(bounds)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
    for texts in (
        chunk
        for batch in batches
        for chunk in frames.iter_chunks(batch[0], CHUNK_BYTES)
    ):
        segments, segment_ids, _ = _split_segments(texts)
        observed = _Observations.of(segments)
        is_obfuscated = observed.substituted | observed.spaced | observed.stretched
        weights = np.bincount(segment_ids) * (
            arrays.segment_counts(is_obfuscated, observed.bounds) == 0
        )
        symbols = np.insert(
            _to_symbols(observed.characters), observed.bounds[1:], _BOUNDARY
        )
        ngrams = symbols.astype(np.int32)
        prev_symbols = np.ones(len(symbols), np.int32)
        for distance in range(1, _ORDER):
            prev_symbols = np.roll(symbols, distance).astype(np.int32) * (
                prev_symbols != _BOUNDARY
            )
            ngrams |= prev_symbols << _SYMBOL_BITS * distance
        np.add.at(counts, ngrams, weights.repeat(np.diff(observed.bounds) + 1))
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "n": counts[ngrams]})


def _argmax_by_state(states: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score for each state, breaking ties by first occurrence."""
    order = states.argsort(kind="stable")
    run_starts, run_lengths = arrays.find_runs(states[order])
    grouped_scores = scores[order]
    max_idx = np.flatnonzero(
        grouped_scores
        == np.maximum.reduceat(grouped_scores, run_starts).repeat(run_lengths)
    )
    return order[max_idx[max_idx.searchsorted(run_starts)]]


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _build_symbol_table().take(code_points, mode="clip")


@functools.cache
def _build_symbol_table() -> np.ndarray:
    def to_symbol(char: str) -> int:
        if not char.isalpha():
            return _BOUNDARY
        lower = ord(char.lower()[0])
        return lower - ord("a") + 1 if char.isascii() else 27 + lower % 5

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(_SYMBOL_TABLE_SIZE)],
        np.int8,
    )
