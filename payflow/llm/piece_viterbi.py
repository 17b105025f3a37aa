"""Batched Viterbi segmentation of words into SentencePiece pieces.

Words of equal length are stacked into a matrix and processed together, one character per step. The
hashes of all substrings ending at that position are looked up in the sorted piece keys, and an
argmax over the candidates gives each word's backpointer.

For a unigram model the best path is the encoding. A BPE model's scores are merge ranks, so the
highest-scoring path can differ from the BPE segmentation. However, a path is the BPE encoding if
and only if every adjacent pair, encoded in isolation, yields the same two pieces (Berglund and van
der Merwe, "Formalizing BPE Tokenization", 2023). Masking all other transitions leaves a single
path, whose ids match those of the SentencePiece library.

A very long run of letters cannot be batched with other words, so it is split into windows that are
batched instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from payflow.llm import arrays
from payflow.llm.arrays import GOLDEN_RATIO_64, KeyIndex
from payflow.llm.vocabulary import Vocabulary

_WORD_BATCH_SIZE = 8192
_WINDOW = 256
_PAIR_CACHE_BITS = 20
# Viterbi state per position: the score of the best path to it, and that path's last piece.
_LATTICE_CELL_DTYPE = np.dtype([("best", np.float64), ("last", np.int32)])


class PieceViterbi:
    """Viterbi encoder for pre-tokens, with byte fallback for out-of-vocabulary characters."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        processor = vocabulary.pre_token_encoder()
        scores = processor.get_score(list(range(len(processor))))
        self._merges = (
            _MergeHistory(vocabulary.pieces, scores) if vocabulary.is_bpe else None
        )
        pieces = self._merges.reachable if self._merges else vocabulary.pieces
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._longest = max(map(len, pieces))
        # The trailing score is for id -1, which the lookup returns for out-of-vocabulary substrings.
        self._scores = np.array([*scores, -math.inf], np.float32)

        ids = np.array(list(pieces.values()))
        characters, bounds = arrays.to_code_points(pa.array(list(pieces)))
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[ids] = np.diff(bounds)
        keys = np.zeros(len(ids), np.uint64)
        for position in range(self._longest):
            active = np.flatnonzero(self._lengths[ids] > position)
            keys[active] = _extend_hashes(
                keys[active], characters[bounds[active] + position]
            )
        self._pieces = KeyIndex(keys, ids)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each non-empty word."""
        characters, bounds = arrays.to_code_points(words)
        lengths = np.diff(bounds)
        by_length = lengths.argsort()[: np.count_nonzero(lengths <= _WINDOW)]
        ids_by_start = np.full(len(characters), -1, np.int32)
        for first, count in zip(*arrays.find_runs(lengths[by_length])):
            for start in range(first, first + count, _WORD_BATCH_SIZE):
                batch = by_length[start : min(start + _WORD_BATCH_SIZE, first + count)]
                positions = bounds[batch] + np.arange(lengths[batch[0]])[:, None]
                _, last = self._advance(
                    characters[positions], self._opening(0, len(batch))
                )
                ids_by_start[positions] = self._trace(last)

        runs = [
            slice(*bounds[word : word + 2])
            for word in np.flatnonzero(lengths > _WINDOW)
        ]
        for run, last in zip(
            runs, self._advance_in_windows([characters[run] for run in runs])
        ):
            ids_by_start[run] = self._trace_alone(last)
        return arrays.to_list_array(*self._with_byte_fallback(words, ids_by_start))

    def _opening(self, padding: int, count: int) -> np.ndarray:
        """Return initial lattice cells, one column per word, after ``padding`` leading characters."""
        cells = np.full(
            (padding + 1, count),
            np.array((-math.inf, self._unknown), _LATTICE_CELL_DTYPE),
        )
        cells["best"][-1] = 0
        return cells

    def _advance(
        self, characters: np.ndarray, initial: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, one word per column. Return ``best`` and ``last`` for all cells."""
        length, count = characters.shape
        best = np.empty((length + 1, count))
        last = np.empty((length + 1, count), np.int32)
        best[: len(initial)], last[: len(initial)] = initial["best"], initial["last"]
        hashes = np.zeros((length, count), np.uint64)
        word_indices = np.arange(count)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._longest), end)
            hashes[starts] = _extend_hashes(hashes[starts], characters[end - 1])
            if end < len(initial):
                continue
            pieces = self._pieces.find(hashes[starts].ravel())
            single_char_ids = pieces[-count:]
            single_char_ids[single_char_ids < 0] = self._unknown
            if self._merges:
                matches = (pieces >= 0).nonzero()[0]
                prev_pieces = last[starts].ravel().take(matches)
                pieces[
                    matches.compress(
                        self._merges.join(prev_pieces, pieces.take(matches))
                    )
                ] = -1
            path_scores = best[starts] + self._scores.take(pieces).reshape(-1, count)
            best_indices = path_scores.argmax(axis=0) * count + word_indices
            best[end], last[end] = path_scores.take(best_indices), pieces.take(
                best_indices
            )
        return best, last

    def _advance_in_windows(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """For each long run, return the last piece of the best path ending at each character.

        A window's initial state is the final cells of the previous window. Every window first runs
        from a guessed state and is rerun until that state converges, which gives the exact result.
        Few passes are needed: in most text the initial state soon stops affecting the path, and
        periodic text repeats (window, state) pairs that are already cached.
        """
        initial = self._opening(self._longest, 1).tobytes()
        run_windows = list(map(self._windows, runs))
        run_states = [[initial] * (len(windows) + 1) for windows in run_windows]
        cache: dict[tuple[bytes, bytes], tuple[np.ndarray, bytes]] = {}
        while True:
            pending = set()
            for windows, states in zip(run_windows, run_states):
                for i, window in enumerate(windows):
                    if cached := cache.get((window, states[i])):
                        states[i + 1] = cached[1]
                    else:
                        pending.add((window, states[i]))
            if not pending:
                break
            while batch := [
                pending.pop() for _ in range(min(len(pending), _WORD_BATCH_SIZE))
            ]:
                cache.update(zip(batch, self._try_windows(batch)))
        return [
            np.concatenate([cache[key][0] for key in zip(windows, states)])[: len(run)]
            for run, windows, states in zip(runs, run_windows, run_states)
        ]

    def _windows(self, run: np.ndarray) -> list[bytes]:
        """Split a run into windows, each with left context of the maximum piece length."""
        padded = np.pad(run, (self._longest, _WINDOW))
        size = self._longest + _WINDOW
        return [
            padded[start : start + size].tobytes()
            for start in range(0, len(run), _WINDOW)
        ]

    def _try_windows(
        self, batch: list[tuple[bytes, bytes]]
    ) -> list[tuple[np.ndarray, bytes]]:
        """Return the backpointers and final state for each (window, initial state) pair."""
        characters, initial = (
            np.frombuffer(b"".join(column), dtype).reshape(len(batch), -1).T
            for column, dtype in zip(zip(*batch), ("<u4", _LATTICE_CELL_DTYPE))
        )
        best, last = self._advance(characters, initial)
        final = np.empty_like(initial)
        final["best"], final["last"] = best[_WINDOW:] - best[-1], last[_WINDOW:]
        return [
            (pointers, state.tobytes())
            for pointers, state in zip(last[-_WINDOW:].T, final.T)
        ]

    def _trace(self, last: np.ndarray) -> np.ndarray:
        """Follow the backpointers and return the piece id starting at each character, or -1."""
        ids_by_start = np.full_like(last[1:], -1)
        word_indices = np.arange(last.shape[1])
        positions = np.full(len(word_indices), len(last) - 1)
        while len(word_indices):
            pieces = last[positions, word_indices]
            positions = positions - self._lengths[pieces]
            ids_by_start[positions, word_indices] = pieces
            word_indices = word_indices[positions > 0]
            positions = positions[positions > 0]
        return ids_by_start

    def _trace_alone(self, last: np.ndarray) -> np.ndarray:
        """Backtrack one long run like ``_trace``, avoiding the cost of an array operation per piece."""
        lengths = self._lengths[last]
        ends = []
        end = len(last) - 1
        while end >= 0:
            ends.append(end)
            end -= lengths.item(end)
        ids_by_start = np.full_like(last, -1)
        ids_by_start[ends - lengths[ends] + 1] = last[ends]
        return ids_by_start

    def _with_byte_fallback(
        self, words: pa.Array, ids_by_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = arrays.unpack(words)
        is_lead_byte = ~arrays.is_continuation_byte(data)
        ids_by_byte = ids_by_start[is_lead_byte.cumsum(dtype=np.int32) - 1]
        ids = np.where(is_lead_byte, ids_by_byte, -1)
        unknown = np.flatnonzero(ids_by_byte == self._unknown)
        ids[unknown] = self._byte_ids[data[unknown]]
        token_starts = np.flatnonzero(ids >= 0)
        return ids[token_starts], token_starts.searchsorted(bounds)


class _MergeHistory:
    """The BPE merge sequence of each piece, used to check which pieces can be adjacent.

    Row ``i`` of the tables holds, for each merge of piece ``i``, the merge's score and the piece's
    first and last symbols before that merge.
    """

    def __init__(self, pieces: dict[str, int], scores: list[float]) -> None:
        self._size = len(scores)
        self._scores = np.array([*scores, -math.inf], np.float32)
        shape = (self._size, max(map(len, pieces)))
        self._next_score = np.full(shape, -math.inf, np.float32)
        self._first_symbol = np.arange(self._size, dtype=np.int32)[:, None].repeat(
            shape[1], axis=1
        )
        self._last_symbol = self._first_symbol.copy()
        piece_scores = {piece: scores[piece_id] for piece, piece_id in pieces.items()}
        self.reachable = {
            piece: pieces[piece]
            for piece in pieces
            if self._build(piece, pieces, piece_scores)
        }

        merge_rules = [
            (pieces[piece[:split]], pieces[piece[split:]], piece_id)
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        ]
        left_ids, right_ids, merged_ids = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self._merged = KeyIndex(self._pair_keys(left_ids, right_ids), merged_ids)
        self._remembered: np.ndarray | None = None

    def join(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether a merge would cross each pair's boundary. Recent results are cached."""
        if self._remembered is None:
            self._remembered = np.full(1 << _PAIR_CACHE_BITS, -1)
        pairs = left_ids.astype(np.int64) * self._size + right_ids
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _PAIR_CACHE_BITS).view(
            np.int64
        )
        entries = self._remembered.take(slots)
        misses = (entries >> 1 != pairs).nonzero()[0]
        if len(misses):
            entries[misses] = pairs[misses] << 1 | self._replay(
                left_ids[misses], right_ids[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges together, highest score first and leftmost on ties."""
        crossed = np.zeros(len(left_ids), bool)
        active = np.arange(len(left_ids))
        row_length = np.int64(self._next_score.shape[1])
        left = left_ids * row_length
        right = right_ids * row_length
        while len(active):
            keys = self._pair_keys(
                self._last_symbol.take(left), self._first_symbol.take(right)
            )
            cross_score = self._scores.take(self._merged.find(keys))
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            crossed[active] = (cross_score > left_score) & (cross_score >= right_score)
            still_active = ~crossed[active] & np.isfinite(
                np.maximum(left_score, right_score)
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return crossed

    def _build(
        self, piece: str, pieces: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Fill a piece's table rows and return whether merging its characters produces it."""
        symbols = list(piece)
        for step in range(len(piece)):
            cell = pieces[piece], step
            self._first_symbol[cell] = pieces[symbols[0]]
            self._last_symbol[cell] = pieces[symbols[-1]]
            pair_scores = [
                piece_scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            self._next_score[cell] = best = max(pair_scores, default=-math.inf)
            if best == -math.inf:
                break
            position = pair_scores.index(best)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return len(symbols) == 1

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return arrays.mix64(left_ids.astype(np.int64) * self._size + right_ids)


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Return each string's hash after appending one character."""
    return (hashes + arrays.mix64(characters)) * GOLDEN_RATIO_64
