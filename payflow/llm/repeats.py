"""Exact substring deduplication: remove passages that also occur in an earlier document.

A suffix array of the whole corpus would not fit in memory. Spark instead partitions candidate text
into small buckets called lanes (see ``anchors``), and each lane gets its own suffix array, in which
equal windows are adjacent. A very frequent passage is spread over many lanes; an aggregation then
compares the first occurrences from those lanes to find the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.columns import prevent_pushdown
from payflow.llm import anchors, arrays, frames
from payflow.llm.frames import KEY
from payflow.llm.suffix_array import build_suffix_arrays

MIN_REPEAT_BYTES = 50

_SORT_CHUNK_BYTES = 1 << 20
# A null ``undecided`` marks a confirmed repeat. Otherwise it holds a window that occurs first in
# its split lane and still has to be compared across lanes.
_MATCH_SCHEMA = "doc_rank long, text_hash long, start long, end long, undecided binary"
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def with_repeats(documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add ``removed_spans``, the sorted maximal repeated byte ranges, and ``kept_bytes``.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a
    document with a smaller ``doc_id``. Substrings may overlap, never cross document boundaries, and
    are matched against the original input, not the deduplicated text. The result is exact.

    Null, empty and shorter texts are unchanged. Repeats within a text or between rows with the same
    id are ignored. Rows with a null id rank after all others. Duplicate rows get identical results.
    """
    joined = frames.left_join_by_key(documents, repeated_spans(documents, min_bytes))
    spans = F.coalesce("removed_spans", F.array().cast(_SPANS_TYPE))
    kept_bytes = _remove_spans(frames.text_bytes(), spans)
    return joined.withColumns(
        {"removed_spans": spans, "kept_bytes": kept_bytes.cast("binary")}
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by ``with_repeats`` from each document's ``text``.

    A partially covered character is removed entirely, so valid UTF-8 stays valid. Documents whose
    whole text is removed are dropped. Texts without repeats, even null or empty, are unchanged.
    """
    spans_col = frames.temp_column_name()
    spans = repeated_spans(documents, min_bytes).withColumnRenamed(
        "removed_spans", spans_col
    )
    deduplicated_text = _remove_spans(
        frames.text_bytes(), F.col(spans_col), whole_characters=True
    )
    is_unchanged = F.col(spans_col).isNull()
    text = F.when(is_unchanged, F.col("text")).otherwise(deduplicated_text)
    deduplicated = frames.left_join_by_key(documents, spans).withColumn(
        "text", prevent_pushdown(text)
    )
    return deduplicated.filter(is_unchanged | (F.col("text") != "")).drop(spans_col)


@frames.stores_only_result
def repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return the key and ``removed_spans`` of each document with repeats; see ``with_repeats``."""
    if min_bytes < arrays.CELL_BYTES:
        raise ValueError(f"repeats must be at least {arrays.CELL_BYTES} bytes long")
    pieces = anchors.find_shared_pieces(documents, min_bytes)
    find_matches = partial(_find_repeated_windows, window=min_bytes)
    matches = frames.map_groups(
        pieces, ["lane"], find_matches, _MATCH_SCHEMA, _SORT_CHUNK_BYTES
    )
    matches = frames.materialize(matches, "findings")

    undecided = matches.filter(F.col("undecided").isNotNull())
    rank_ranges = undecided.groupBy("undecided").agg(
        F.min("doc_rank").alias("earliest"), F.max("doc_rank").alias("latest")
    )
    rank_ranges = frames.materialize(
        rank_ranges.filter(F.col("earliest") < F.col("latest")), "contested"
    )
    cross_lane_repeats = undecided.join(rank_ranges, "undecided").filter(
        F.col("doc_rank") > F.col("earliest")
    )
    lane_repeats = matches.filter(F.col("undecided").isNull()).drop("undecided")
    return _merge_spans(
        lane_repeats.unionByName(cross_lane_repeats.select(*lane_repeats.columns))
    )


def _find_repeated_windows(
    pieces: pa.RecordBatch, lanes: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Find the windows that also occur in an earlier document in the same lane."""
    data, bounds = arrays.unpack(pieces["content"])
    order = build_suffix_arrays(data, bounds[lanes])
    piece_at = arrays.parent_indices(np.diff(bounds))
    order = order[order + window <= bounds[1:][piece_at[order]]]

    cells = arrays.sliding_cells(data)
    differs = np.zeros(len(order) - 1, bool)
    for offset in arrays.cell_offsets(window):
        values = cells[offset:][order]
        differs |= values[1:] != values[:-1]
    first, counts = arrays.runs_from_breaks(differs, len(order))
    window_ids = arrays.parent_indices(counts)
    ranks = pieces["doc_rank"].to_numpy()[piece_at[order]]
    repeated = ranks > np.minimum.reduceat(ranks, first)[window_ids]

    def build_matches(
        starts: np.ndarray, lengths: np.ndarray | int, undecided: pa.Array
    ):
        piece = piece_at[starts]
        starts = starts - bounds[piece] + pieces["start"].to_numpy()[piece]
        span = {"start": starts, "end": starts + lengths, "undecided": undecided}
        return pa.record_batch({name: pieces[name].take(piece) for name in KEY} | span)

    starts = np.sort(order[repeated])
    first, counts = arrays.runs_from_breaks(np.diff(starts) > 1, len(starts))
    yield build_matches(
        starts[first], counts + window - 1, pa.nulls(len(first), pa.binary())
    )

    # Periodic text repeats the same window many times; resolve overlapping occurrences as one span.
    undecided = (
        ~repeated & pieces["split"].to_numpy(zero_copy_only=False)[piece_at[order]]
    )
    sorted_ids, starts = np.divmod(
        np.sort((window_ids * len(data) + order)[undecided]), len(data)
    )
    breaks = (
        (np.diff(sorted_ids) > 0)
        | (np.diff(piece_at[starts]) > 0)
        | (np.diff(starts) > window)
    )
    first, counts = arrays.runs_from_breaks(breaks, len(starts))
    by_start = starts[first].argsort()
    starts, ends = (
        starts[first[by_start]],
        starts[(first + counts - 1)[by_start]] + window,
    )
    content = np.lib.stride_tricks.sliding_window_view(data, window)[starts].ravel()
    yield build_matches(
        starts, ends - starts, arrays.pack(content, window * np.arange(len(starts) + 1))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted list per document."""
    by_start = Window.partitionBy(*KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("start") > prev_max_end)
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(by_start))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = with_run_ids.groupBy(*KEY, "run").agg(span.alias("span"))
    return merged.groupBy(*KEY).agg(
        F.sort_array(F.collect_list("span")).alias("removed_spans")
    )


def _remove_spans(
    content: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside the sorted spans, as a string that may be invalid UTF-8."""

    def concat_gaps(data: Column) -> Column:
        def align(position: Column, step: int) -> Column:
            return (
                _find_char_boundary(data, position, step)
                if whole_characters
                else position
            )

        starts = F.array_prepend(
            F.transform(spans, lambda span: align(span["end"], 1)), 0
        )
        ends = F.transform(spans, lambda span: align(span["start"], -1))
        ends = F.array_append(ends, F.length(data).cast("long"))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "")

    return frames.let(content, concat_gaps)


def _find_char_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary in the direction of ``step``."""

    def boundary_or_null(offset: Column) -> Column:
        return F.when(
            ~F.substr(data, offset + 1, F.lit(1)).between(b"\x80", b"\xbf"), offset
        )

    return F.coalesce(
        *(boundary_or_null(position + step * i) for i in range(4)), position
    )
