"""Cluster and deduplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are first collapsed into one set. ``chosen_path`` generates candidates from compact
sketches, ``links`` verifies them against the full texts, and linked sets are merged into duplicate
classes.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.llm import arrays, frames, links
from payflow.llm.chosen_path import NUM_TOKENS, ChosenPath, embed
from payflow.llm.components import connected_components
from payflow.llm.frames import KEY
from payflow.llm.words import Words

SHINGLE_WORDS = 5

# Use 128 bits, since a 64-bit hash risks collisions at a few billion texts.
_TEXT_HASH_COLUMNS = ["text_hash", "second_hash"]


def with_classes(
    documents: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each row's near-duplicate ``class_id`` and link count, ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    the search threshold. Words are split on whitespace and compared without normalization.
    ``n_links`` includes links to identical texts and duplicate rows. A class is a connected
    component of the link graph. Its ID is its smallest ``doc_id``, or null if it has none.

    There are no false positives, and each link is found with a probability of at least the search's
    recall. A text shorter than a shingle is treated as a single shingle. Null and blank texts have
    no shingles and therefore no links.
    """
    classes_df = _find_linked_documents(documents, search, shingle_words)
    class_id = F.nullif("class_rank", F.lit(frames.NULL_ID_RANK)).alias("class_id")
    joined_df = frames.left_join_by_key(
        documents, classes_df.select(*KEY, class_id, "n_links")
    )
    return joined_df.withColumns(
        {
            "class_id": F.coalesce("class_id", F.col("doc_id").cast("long")),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each ``with_classes`` class.

    Ties are broken by row hash, and identical rows are deduplicated. All rows with null or blank
    text are kept.
    """
    linked_df = _find_linked_documents(
        documents, search, shingle_words, classes_only=True
    )
    canonical_df = frames.only(documents, linked_df.filter("is_first"))
    row_number_col = frames.temp_column_name()
    dedup_window = Window.partitionBy(*frames.key_expressions()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    canonical_df = canonical_df.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return frames.anti_join_by_key(documents, linked_df).union(
        canonical_df.drop(row_number_col)
    )


@frames.stores_only_result
def _find_linked_documents(
    documents: DataFrame,
    search: ChosenPath,
    shingle_words: int,
    classes_only: bool = False,
) -> DataFrame:
    """Return the key, ``class_rank``, ``n_links`` and ``is_first`` for each linked document."""
    minhash_udf = frames.chunked_udf(
        partial(_compute_minhash_tokens, shingle_words=shingle_words), "array<int>"
    )
    second_hash = F.xxhash64(F.lit(1), frames.text_bytes()).alias("second_hash")
    sketches_df = frames.select_with_key(
        documents, second_hash, minhash_udf(frames.text_bytes()).alias("tokens")
    )
    sketches_df = frames.materialize(
        sketches_df.filter(F.size("tokens") > 0), "sketches"
    )
    sets_df = sketches_df.groupBy(*_TEXT_HASH_COLUMNS).agg(
        F.min("doc_rank").alias("doc_rank"),
        F.count("*").alias("copies"),
        F.first("tokens").alias("tokens"),
    )
    sets_df = frames.materialize(
        sets_df.withColumn("set_id", F.monotonically_increasing_id()), "sets"
    )

    groups_df = search.groups(sets_df.select("set_id", "tokens"))
    home_groups_df = frames.materialize(
        links.assign_home_groups(groups_df).join(sets_df.drop("tokens"), "set_id"),
        "homes",
    )
    texts_df = frames.select_with_key(
        frames.split_candidate_matches(documents, home_groups_df)[0],
        frames.text_bytes().alias("content"),
    )
    members_df = frames.materialize(
        texts_df.dropDuplicates(KEY).join(home_groups_df, KEY), "members"
    )
    links_df = links.LinkCounter(search.threshold, shingle_words, classes_only).count(
        groups_df, members_df
    )

    classes_df = _assign_duplicate_classes(
        sets_df.drop("tokens"), frames.materialize(links_df, "links")
    )
    linked_df = (
        sketches_df.select("doc_rank", *_TEXT_HASH_COLUMNS)
        .distinct()
        .join(classes_df, _TEXT_HASH_COLUMNS)
    )
    is_first = (_build_key_struct() == F.col("first")).alias("is_first")
    return linked_df.select(
        *KEY, F.col("first.doc_rank").alias("class_rank"), "n_links", is_first
    )


def _assign_duplicate_classes(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each linked text's link count and the key of its class's canonical row (``first``)."""
    link_counts_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    components_df = connected_components(links_df.select("set_id", "root"))
    link_counts_df = link_counts_df.join(
        components_df.toDF("set_id", "component"), "set_id"
    )
    joined_df = sets_df.join(link_counts_df, "set_id", "left")
    linked_df = joined_df.select(
        "doc_rank",
        *_TEXT_HASH_COLUMNS,
        F.coalesce("component", "set_id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked_df = frames.materialize(linked_df.filter("n_links > 0"), "linked")
    canonical_keys_df = frames.materialize(
        linked_df.groupBy("component").agg(F.min(_build_key_struct()).alias("first")),
        "firsts",
    )
    return linked_df.join(canonical_keys_df, "component").select(
        *_TEXT_HASH_COLUMNS, "n_links", "first"
    )


def _build_key_struct() -> Column:
    return F.struct(*KEY)


def _compute_minhash_tokens(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles = Words.as_written(texts).shingles(shingle_words)
    has_shingles = shingles.counts > 0
    return arrays.to_list_array(
        embed(shingles)[has_shingles].ravel(),
        arrays.lengths_to_bounds(has_shingles * NUM_TOKENS),
    )
