"""Detect documents that contain verbatim or paraphrased benchmark items.

Corpus passages are compared with benchmark passages by cosine similarity in a latent space (see
``latent``). Each candidate match is verified by the word-level longest common subsequence (LCS) of
the surrounding text and the full item, plus a check for the item's answer. The benchmark is split
into blocks of bounded size, each with its own latent space, and each corpus scan covers several
blocks. Corpus texts are never shuffled. Their term ids are shuffled once for deduplication, so that
duplicate texts do not bias the latent spaces.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm import arrays, frames
from payflow.llm.arrays import KeyIndex
from payflow.llm.frames import KEY
from payflow.llm.latent import PASSAGE_WORDS, CorpusSummary, LatentSpace, Passages
from payflow.llm.words import Words

_LEAK_SCHEMA = "struct<item_id:bigint,overlap:double,cosine:double,has_answer:boolean>"
_LEAK_FIELDS = [("item_id", pa.int64()), ("overlap", pa.float64())]
_LEAK_FIELDS += [("cosine", pa.float64()), ("has_answer", pa.bool_())]
_TRAILING_WORDS = 5


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and resource limits for benchmark leak detection.

    An item is leaked if a document span contains at least ``min_overlap`` of its words in order, or
    ``min_overlap_with_answer`` of them plus the full answer. Both cases require ``min_words``
    matching words, so shorter items are never reported. A span is a candidate if its cosine
    similarity reaches ``min_cosine`` in a ``rank``-dimensional latent space fitted to the whole
    corpus. Each space covers about ``block_bytes`` of the benchmark and uses ``4 * rank`` bytes per
    distinct word in that block. Tasks keep ``blocks_per_scan`` spaces in memory at a time.
    """

    min_overlap: float = 0.75
    min_overlap_with_answer: float = 0.5
    min_words: int = 8
    min_cosine: float = 0.55
    rank: int = 256
    block_bytes: int = 256 << 10
    blocks_per_scan: int = 8


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of leaked items, sorted by ``item_id``.

    Each entry holds the ``overlap``, ``cosine`` and ``has_answer`` of the item's best match. The
    benchmark needs ``item_id`` and ``text`` columns. ``answer`` is optional and defaults to the
    item's last five words when missing or blank. Matching ignores case and punctuation. Null and
    empty texts on either side never match. Items with the same id (including null) are reported as
    a single item.
    """
    joined_df = frames.left_join_by_key(
        documents, _find_contaminated_documents(documents, benchmark, search)
    )
    leaks = F.coalesce("leaks", F.array().cast(f"array<{_LEAK_SCHEMA}>"))
    return joined_df.withColumns({"leaks": leaks, "contaminated": F.size(leaks) > 0})


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents that ``with_leaks`` would flag and return the rest unchanged."""
    return frames.anti_join_by_key(
        documents, _find_contaminated_documents(documents, benchmark, search)
    )


def longest_common_subsequence(item_terms: list[int], text_terms: list[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(item_terms):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(item_terms)) - 1
    for term in text_terms:
        if matches := unmatched & position_masks.get(term, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(item_terms) - unmatched.bit_count()


@frames.stores_only_result
def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    answer = frames.valid_text("answer") if "answer" in benchmark.columns else F.lit("")
    items_df = benchmark.select(
        F.col("item_id").cast("long"), frames.valid_text(), answer
    )
    items_df = frames.materialize(
        items_df.toDF("item_id", "text", "answer").distinct(), "items"
    )
    total_bytes = items_df.agg(
        F.sum(8 + F.octet_length("text") + F.octet_length("answer"))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / search.block_bytes))

    block_id = F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks))
    leak_dfs = []
    for first_block in range(0, num_blocks, search.blocks_per_scan):
        scan_block_ids = range(
            first_block, min(first_block + search.blocks_per_scan, num_blocks)
        )
        fitted_blocks = _fit_blocks(
            [items_df.filter(block_id == i) for i in scan_block_ids], documents, search
        )
        shared_blocks = documents.sparkSession.sparkContext.broadcast(fitted_blocks)
        leaks_udf = frames.chunked_udf(
            functools.partial(_find_leaks, shared_blocks), f"array<{_LEAK_SCHEMA}>"
        )
        scanned_df = frames.select_with_key(
            documents, leaks_udf(frames.valid_text()).alias("leaks")
        )
        leak_dfs.append(
            frames.materialize(scanned_df.select(*KEY, F.inline("leaks")), "leaks")
        )
        shared_blocks.destroy()

    leak = F.struct(*(name for name, _ in _LEAK_FIELDS))
    all_leaks_df = functools.reduce(DataFrame.union, leak_dfs)
    best_leaks_df = all_leaks_df.groupBy(*KEY, "item_id").agg(F.max(leak).alias("leak"))
    return best_leaks_df.groupBy(*KEY).agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )


def _fit_blocks(
    block_dfs: list[DataFrame], documents: DataFrame, search: LeakSearchConfig
) -> list[_BenchmarkBlock]:
    """Build and fit the benchmark blocks, skipping any with no item of at least ``min_words``."""
    blocks = [
        block
        for df in block_dfs
        if len((block := _BenchmarkBlock(df.toArrow(), search)).words)
    ]
    if not blocks:
        return []
    word_hashes = np.concatenate([block.words for block in blocks])
    corpus = CorpusSummary.of(documents, word_hashes)
    return [block.fitted_to(corpus) for block in blocks]


def _find_leaks(shared_blocks, texts: pa.Array) -> pa.Array:
    words = Words.normalized(texts)
    leaks = [[] for _ in range(len(texts))]
    for block in shared_blocks.value if len(words.hashes) else ():
        for text_idx, leak in block.leaks_in(words):
            leaks[text_idx].append(leak)
    return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))


class _BenchmarkBlock:
    """A block of benchmark items encoded as term ids, with their passage embeddings."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        items = items.filter(Words.normalized(items["text"]).counts >= search.min_words)
        texts = Words.normalized(items["text"])
        answers = Words.normalized(items["answer"])
        self._search = search
        self._ids = items["item_id"].to_pylist()
        self.words = np.unique(np.concatenate([texts.hashes, answers.hashes]))
        self._vocabulary = KeyIndex(self.words)

        def to_term_ids(words: Words) -> list[list[int]]:
            return arrays.to_list_array(
                self._vocabulary.find(words.hashes), words.bounds
            ).to_pylist()

        self._items = to_term_ids(texts)
        self._lengths = texts.counts
        answer_item_pairs = zip(to_term_ids(answers), self._items)
        self._answers = [
            answer or item[-_TRAILING_WORDS:] for answer, item in answer_item_pairs
        ]
        self._queries = Passages.of(self._vocabulary.find(texts.hashes), texts.bounds)
        # Relax the threshold for short items: a copy only partly fills a passage, so it scores lower.
        fill_ratio = np.minimum(self._lengths[self._queries.text] / PASSAGE_WORDS, 1)
        self._min_cosines = (search.min_cosine * fill_ratio**0.25).astype(np.float32)

    def fitted_to(self, corpus: CorpusSummary) -> _BenchmarkBlock:
        self._space = LatentSpace.fit(
            corpus, self.words, self._queries, self._search.rank
        )
        self._vectors = np.vstack(
            [vectors for _, vectors in self._space.embed(self._queries)]
        )
        return self

    def leaks_in(self, words: Words) -> Iterator[tuple[int, tuple]]:
        """Yield the text index and leak fields for each span that leaks an item."""
        terms = self._vocabulary.find(words.hashes)
        for text_idx, item_idx, start, stop, cosine in self._places(
            terms, words.bounds
        ):
            if result := self._check(item_idx, terms[start:stop].tolist()):
                yield text_idx, (
                    self._ids[item_idx],
                    result[0],
                    round(cosine, 3),
                    result[1],
                )

    def _places(self, terms: np.ndarray, bounds: np.ndarray) -> zip:
        """Return candidate spans as (text index, item index, start, stop, best cosine) tuples."""
        passages, hits = Passages.of(terms, bounds), []
        for batch_start, vectors in self._space.embed(passages):
            cosines = vectors @ self._vectors.T
            hit_idx = np.flatnonzero(cosines >= self._min_cosines)
            passage_idx, query_idx = np.divmod(hit_idx, len(self._vectors))
            hits.append((batch_start + passage_idx, query_idx, cosines.take(hit_idx)))
        passage_idx, query_idx, cosine = map(np.concatenate, zip(*hits))

        # Deduplicate hits that imply the same item start offset, keeping the highest cosine.
        text_idx, item_idx = passages.text[passage_idx], self._queries.text[query_idx]
        start = (
            bounds[text_idx]
            + passages.start[passage_idx]
            - self._queries.start[query_idx]
        )
        order = np.lexsort((-cosine, start, item_idx, text_idx))
        best = order[
            arrays.find_runs(text_idx[order], item_idx[order], start[order])[0]
        ]
        text_idx, item_idx, start, length = (
            text_idx[best],
            item_idx[best],
            start[best],
            self._lengths[item_idx[best]],
        )
        padding = PASSAGE_WORDS + length // 4
        stop = np.minimum(start + length + padding, bounds[text_idx + 1])
        start = np.maximum(start - np.minimum(padding, length), bounds[text_idx])
        return zip(
            *(
                column.tolist()
                for column in (text_idx, item_idx, start, stop, cosine[best])
            )
        )

    def _check(self, item_idx: int, span: list[int]) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the span leaks the item, otherwise None."""
        search = self._search
        answer = self._answers[item_idx]
        lcs_length = longest_common_subsequence(self._items[item_idx], span)
        overlap = lcs_length / len(self._items[item_idx])
        min_threshold = min(search.min_overlap, search.min_overlap_with_answer)
        if lcs_length < search.min_words or overlap < min_threshold:
            return None
        has_answer = any(span[i : i + len(answer)] == answer for i in range(len(span)))
        return (
            (overlap, has_answer)
            if has_answer or overlap >= search.min_overlap
            else None
        )
