"""Latent semantic analysis (LSA) for finding passages similar to a set of queries.

Passages are sliding windows of 32 words with a stride of 16. Each is represented as a TF-IDF vector
over the query vocabulary, with frequencies computed over the whole corpus. A randomized SVD (Halko,
Martinsson and Tropp, 2011) of all passages reduces these vectors to a few hundred dimensions.

The SVD only needs the Gram matrix A^T A of the passage matrix A, and its size is independent of the
corpus size. Spark aggregates it once and stores it as tiles. Only matrix products with one row per
term are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.llm import arrays, frames
from payflow.llm.arrays import KeyIndex
from payflow.llm.words import Words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_TERMS_PER_ROW = 256
_PASSAGE_BATCH_SIZE = 256
# Cell indices within a tile must fit in 16 bits.
_TILE_SIDE = 256
_TILE_CELLS = _TILE_SIDE**2
# Each task holds the sums for one band (68 MB), enough for the full lower triangle of 4,096 terms.
_TILES_PER_BAND = 136
_TILE_SCHEMA = "top long, left long, cells binary, values binary"


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a batch of texts. Each spans two adjacent rows of ``halves``.

    The rows contain term ids, with -1 for out-of-vocabulary words and end-of-text padding.
    """

    halves: np.ndarray
    first_half: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, bounds: np.ndarray) -> Passages:
        """Split texts, given as term ids, into passages. A text with no words has no passages."""
        word_counts = np.diff(bounds)
        passage_counts = np.maximum(
            (word_counts - 1) // STRIDE, np.minimum(word_counts, 1)
        )
        row_bounds = arrays.lengths_to_bounds(passage_counts + 1)
        halves = np.full(row_bounds[-1] * STRIDE, -1, np.int32)
        halves[arrays.concat_ranges(row_bounds[:-1] * STRIDE, word_counts)] = terms
        first_half = arrays.concat_ranges(row_bounds[:-1], passage_counts)
        starts = STRIDE * arrays.concat_ranges(0, passage_counts)
        return cls(
            halves.reshape(-1, STRIDE),
            first_half,
            arrays.parent_indices(passage_counts),
            starts,
        )

    def terms(self) -> np.ndarray:
        """Return a matrix of term ids with one row per passage."""
        return np.hstack(
            [self.halves[self.first_half], self.halves[self.first_half + 1]]
        )


@dataclass(frozen=True)
class CorpusSummary:
    """Corpus data needed for fitting, computed in two scans and reused across latent spaces.

    ``idf`` holds the IDF of each ``vocabulary`` term, computed over all ``passages``. ``texts``
    stores the packed ``terms`` of each text after deduplication.
    """

    vocabulary: KeyIndex
    idf: np.ndarray
    texts: DataFrame
    passages: int

    @classmethod
    def of(cls, documents: DataFrame, word_hashes: np.ndarray) -> CorpusSummary:
        """Compute the IDF of the given words and materialize each distinct text's term ids."""
        texts = documents.select(frames.valid_text().alias("text"))
        vocabulary = KeyIndex(np.unique(word_hashes))
        num_passages, passage_frequencies = _count_passage_frequencies(
            texts, vocabulary
        )
        idf = np.log((num_passages + 2) / (passage_frequencies + 1))
        terms_udf = frames.chunked_udf(partial(_pack_text_terms, vocabulary), "binary")
        distinct_df = texts.select(
            F.xxhash64("text"), terms_udf("text").alias("terms")
        ).distinct()
        return cls(
            vocabulary,
            idf,
            frames.materialize(distinct_df.select("terms"), "terms"),
            num_passages,
        )


@dataclass(frozen=True)
class LatentSpace:
    """IDF-scaled right singular vectors per term, plus a final zero row for out-of-vocabulary words."""

    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: CorpusSummary,
        word_hashes: np.ndarray,
        queries: Passages,
        rank: int,
    ) -> LatentSpace:
        """Fit an SVD to the queries and the whole corpus. Term ``i`` is ``word_hashes[i]``.

        The corpus is downweighted to the same total weight as the queries, so that the queries stay
        distinguishable in the latent space.
        """
        corpus_term_ids = np.append(corpus.vocabulary.find(word_hashes), np.int32(-1))
        term_id_map = np.full(len(corpus.vocabulary) + 1, -1, np.int32)
        term_id_map[corpus_term_ids[:-1]] = np.arange(len(word_hashes))
        idf = np.append(corpus.idf, 0)[corpus_term_ids].astype(np.float32)

        query_rows = pa.table(
            {"terms": _pack_passage_terms(corpus_term_ids[queries.terms()])}
        )
        query_rows = corpus.texts.sparkSession.createDataFrame(query_rows).withColumn(
            "weight", F.lit(1.0)
        )
        corpus_weight = math.sqrt(min(1, len(queries.text) / max(1, corpus.passages)))
        matrix_df = corpus.texts.withColumn("weight", F.lit(corpus_weight)).union(
            query_rows.coalesce(1)
        )
        return cls(
            idf[:, None] * right_singular_vectors(matrix_df, idf, rank, term_id_map)
        )

    def embed(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield batches of L2-normalized embeddings as (first passage index, vectors) pairs."""
        for batch_start in range(0, len(passages.text), _PASSAGE_BATCH_SIZE):
            rows = passages.first_half[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
            half_vectors = _sum_rows(
                self.term_vectors, passages.halves[rows[0] : rows[-1] + 2]
            )
            vectors = half_vectors[rows - rows[0]] + half_vectors[rows - rows[0] + 1]
            vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-12)[:, None]
            yield batch_start, vectors


def right_singular_vectors(
    matrix_df: DataFrame, idf: np.ndarray, rank: int, numbers: np.ndarray | None = None
) -> np.ndarray:
    """Return the top right singular vectors of the passage TF-IDF matrix, one per column.

    Each row of ``matrix_df`` holds a text's packed ``terms`` and a ``weight``, the norm that its
    passage vectors are scaled to. If the terms come from a larger vocabulary, ``numbers`` maps each
    term id to its index in ``idf`` (or -1 if absent) and ends with a -1 sentinel. Like ``idf``, the
    result ends with a row of zeros.
    """
    num_terms = len(idf) - 1
    if numbers is None:
        numbers = np.append(np.arange(num_terms), -1).astype(np.int32)
    shape = (num_terms, min(num_terms, rank + _OVERSAMPLING))
    sketch = np.random.default_rng(0).standard_normal(shape, np.float32)
    with storage.scratch_space(matrix_df.sparkSession):
        gram_df = _compute_lower_gram(matrix_df, numbers, idf)
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.pad(np.linalg.qr(sketch)[0], ((0, 1), (0, 0)))
            sketch = idf[:-1, None] * _multiply_gram(gram_df, idf[:, None] * basis)
    _, eigenvectors = np.linalg.eigh(basis[:-1].T @ sketch)
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _compute_lower_gram(
    matrix_df: DataFrame, numbers: np.ndarray, idf: np.ndarray
) -> DataFrame:
    """Materialize the tiles of the lower triangle L, where A^T A = D (L + L^T) D and D = diag(idf).

    Tiles are sparse and list only nonzero ``cells``. The texts are scanned once per band of rows.
    """

    def sum_tiles(partials: pa.Table) -> pa.Table:
        cells = arrays.unpack(partials["cells"], np.uint16)[0]
        sums = np.bincount(cells, arrays.unpack(partials["values"], np.float32)[0])
        return pa.table(
            _build_tile_batch(
                partials["top"][0].as_py(), partials["left"][0].as_py(), sums
            )
        )

    tiles_per_row = 1 + np.arange(math.ceil((len(idf) - 1) / _TILE_SIDE))
    band_dfs = []
    for band in arrays.slice_by_size(tiles_per_row, _TILES_PER_BAND):
        partials_df = matrix_df.mapInArrow(
            partial(_compute_band_sums, band, numbers, idf), _TILE_SCHEMA
        )
        band_dfs.append(
            frames.materialize(
                partials_df.groupBy("top", "left").applyInArrow(
                    sum_tiles, _TILE_SCHEMA
                ),
                "gram",
            )
        )
    return reduce(DataFrame.union, band_dfs)


def _compute_band_sums(
    band: slice, numbers: np.ndarray, idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's weighted term co-occurrences into partial tiles for one band of tile rows."""
    tile_coords = [
        (top, left) for top in range(band.start, band.stop) for left in range(top + 1)
    ]
    sums = np.zeros(len(tile_coords) * _TILE_CELLS)
    tile_idx, offset_in_tile = np.divmod(np.arange(len(idf)), _TILE_SIDE)
    tiles_above = (tile_idx * (tile_idx + 1) - band.start * (band.start + 1)) // 2
    row_offsets = tiles_above * _TILE_CELLS + offset_in_tile * _TILE_SIDE
    column_offsets = tile_idx * _TILE_CELLS + offset_in_tile

    for terms, weights in _iter_sorted_passages(numbers, batches):
        pair_weights = weights**2 / np.maximum(
            _compute_squared_norms(terms, idf), 1e-24
        )
        in_band = (terms >= band.start * _TILE_SIDE) & (terms < band.stop * _TILE_SIDE)
        columns = column_offsets.take(terms)
        for position in np.flatnonzero(in_band.any(axis=1)):
            passage_idx = np.flatnonzero(in_band[position])
            rows = row_offsets.take(terms[position].take(passage_idx))
            increments = pair_weights.take(passage_idx)
            np.add.at(sums, rows + columns[position].take(passage_idx), increments / 2)
            for prev_columns in columns[:position]:
                np.add.at(sums, rows + prev_columns.take(passage_idx), increments)

    for (top, left), tile_sums in zip(tile_coords, sums.reshape(-1, _TILE_CELLS)):
        if tile_sums.any():
            yield _build_tile_batch(top * _TILE_SIDE, left * _TILE_SIDE, tile_sums)


def _build_tile_batch(top: int, left: int, sums: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(sums != 0)
    cells = nonzero.astype(np.uint16).tobytes()
    values = sums[nonzero].astype(np.float32).tobytes()
    return pa.record_batch(
        {"top": [top], "left": [left], "cells": [cells], "values": [values]}
    )


def _iter_sorted_passages(
    numbers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (term ids, weights) with one passage per column, sorted ascending with -1 last."""
    for batch in batches:
        sizes = pc.binary_length(batch["terms"]).to_numpy()
        for chunk in (
            batch[chunk_slice]
            for chunk_slice in arrays.slice_by_size(sizes, frames.CHUNK_BYTES)
        ):
            corpus_term_ids, bounds = arrays.unpack(chunk["terms"], np.int32)
            passages = Passages.of(numbers.take(corpus_term_ids), bounds)
            terms = passages.terms()
            terms.view(np.uint32).sort(axis=1)
            yield terms.T.copy(), chunk["weight"].to_numpy()[passages.text]


def _compute_squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each sorted passage's TF-IDF vector.

    Squared term counts are accumulated using the identity n^2 = 1 + 3 + ... + (2n - 1).
    """
    idf_squared, odd_factor = idf * idf, 1
    squared_norms = idf_squared.take(terms[0])
    for previous, current in zip(terms, terms[1:]):
        odd_factor = (current == previous) * (odd_factor + np.float32(1)) + 1
        squared_norms += odd_factor * idf_squared.take(current)
    return squared_norms


def _multiply_gram(gram_df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute (L + L^T) @ basis. Each task multiplies its tiles, and Spark sums the products."""
    basis_broadcast = gram_df.sparkSession.sparkContext.broadcast(basis)

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_basis = basis_broadcast.value
        product = np.zeros_like(basis_broadcast.value)
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            rows, columns = (
                slice(tile[edge], tile[edge] + _TILE_SIDE) for edge in ("top", "left")
            )
            dense = np.zeros((_TILE_SIDE, _TILE_SIDE), np.float32)
            cells = np.frombuffer(tile["cells"], np.uint16)
            dense.put(cells, np.frombuffer(tile["values"], np.float32))
            dense = dense[: len(local_basis[rows]), : len(local_basis[columns])]
            product[rows] += dense @ local_basis[columns]
            product[columns] += dense.T @ local_basis[rows]
        starts = np.arange(0, len(product), _TERMS_PER_ROW)
        bounds = np.append(starts, len(product)) * product.shape[1]
        yield pa.record_batch(
            {"start": starts, "values": arrays.pack(product.ravel(), bounds)}
        )

    def sum_products(products: pa.Table) -> pa.Table:
        values = arrays.unpack(products["values"], np.float32)[0].reshape(
            len(products), -1
        )
        total = values.sum(axis=0, dtype=np.float64).astype(np.float32)
        return pa.table({"start": products["start"][:1], "values": [total.tobytes()]})

    schema = "start long, values binary"
    product_df = (
        gram_df.mapInArrow(multiply_tiles, schema)
        .groupBy("start")
        .applyInArrow(sum_products, schema)
    )
    values = arrays.unpack(product_df.toArrow().sort_by("start")["values"], np.float32)[
        0
    ]
    basis_broadcast.destroy()
    return values.reshape(basis.shape)[:-1]


def _count_passage_frequencies(
    texts: DataFrame, vocabulary: KeyIndex
) -> tuple[int, np.ndarray]:
    """Return the total passage count and the number of passages containing each term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for terms in _iter_passage_terms(vocabulary, batches):
            terms.sort(axis=1)
            is_first_occurrence = np.diff(terms, axis=1, prepend=np.int32(-1)) > 0
            counts += np.bincount(terms[is_first_occurrence], minlength=len(counts))
            counts[-1] += len(terms)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"term": nonzero, "n": counts[nonzero]})

    totals = (
        texts.mapInArrow(count_partition, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), len(vocabulary) + 1
    )
    return int(counts[-1]), counts[:-1]


def _iter_passage_terms(
    vocabulary: KeyIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for texts in (
        chunk for batch in batches for chunk in frames.iter_chunks(batch["text"])
    ):
        words = Words.normalized(texts)
        yield Passages.of(vocabulary.find(words.hashes), words.bounds).terms()


def _pack_text_terms(vocabulary: KeyIndex, texts: pa.Array) -> pa.Array:
    words = Words.normalized(texts)
    return arrays.pack(vocabulary.find(words.hashes), words.bounds)


def _pack_passage_terms(terms: np.ndarray) -> pa.Array:
    return arrays.pack(terms.ravel(), PASSAGE_WORDS * np.arange(len(terms) + 1))


def _sum_rows(matrix: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    total = matrix.take(row_idx[:, 0], axis=0)
    for indices in row_idx.T[1:]:
        total += matrix.take(indices, axis=0)
    return total
