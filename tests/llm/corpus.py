"""Synthetic documents and reference implementations of the operators for the corpus tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha jé ki lo mu na pö qui ra se ti vu wa xe zo".split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: object, count: int = 60) -> str:
    """Generate a text of space-separated synthetic words."""
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(tokens)


def sample_mixed_words(text: str, seed: object, count: int) -> str:
    """Sample words, each equally likely to come from the text or to be a filler word."""
    tokens = text.split()
    return " ".join(
        random.Random(str(seed)).choices(tokens + ["other"] * len(tokens), k=count)
    )


def count_passage_terms(texts: list[str], terms: list[str]) -> np.ndarray:
    """Count each term in sliding windows of 32 words with a stride of 16."""
    tokenized = [text.split() for text in texts]
    passages = [
        tokens[start : start + 32]
        for tokens in tokenized
        for start in range(0, max(len(tokens) - 16, 1), 16)
    ]
    return np.array([[passage.count(term) for term in terms] for passage in passages])


def compute_exact_term_vectors(
    texts: list[str], item: str, terms: list[str]
) -> np.ndarray:
    """Return IDF-weighted right singular vectors per term, using a dense SVD of all passages."""
    counts = count_passage_terms(texts, terms)
    idf = np.log((len(counts) + 2) / (np.count_nonzero(counts, axis=0) + 1))

    def compute_normalized_tfidf(docs: list[str]) -> np.ndarray:
        tfidf = count_passage_terms(docs, terms) * idf
        return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-12)

    queries = compute_normalized_tfidf([item])
    corpus = compute_normalized_tfidf(sorted(set(texts)))
    matrix = np.vstack([queries, corpus * math.sqrt(len(queries) / len(counts))])
    return idf[:, None] * np.linalg.svd(matrix, full_matrices=False)[2].T


def compute_duplicate_byte_masks(
    rows: list[tuple], window: int = 50
) -> list[list[bool]]:
    """For each (ID, text) row, flag the bytes in any window that also occurs under a lower ID."""
    encoded_docs = [
        (math.inf if rank is None else rank, (text or "").encode())
        for rank, text in rows
    ]
    min_rank = defaultdict(lambda: math.inf)
    for rank, data in encoded_docs:
        for start in range(len(data) - window + 1):
            content = data[start : start + window]
            min_rank[content] = min(min_rank[content], rank)
    masks = [[False] * len(data) for _, data in encoded_docs]
    for (rank, data), mask in zip(encoded_docs, masks):
        for start in range(len(data) - window + 1):
            if min_rank[data[start : start + window]] < rank:
                mask[start : start + window] = [True] * window
    return masks


def compute_similarity_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    """Return (index, cluster ID, link count) per text, by all-pairs Jaccard on 5-word shingles."""
    tokenized = [(text or "").encode().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        - {()}
        for tokens in tokenized
    ]
    adjacency = [
        [
            n
            for n, right in enumerate(shingle_sets)
            if left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    cluster_ids: dict[int, int] = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        (n, cluster_ids[n], max(len(adjacency[n]) - 1, 0)) for n in range(len(texts))
    ]
