"""Partition a corpus to co-locate identical byte windows without shuffling every window.

A window's anchor is its minimizer: the minimum hash among its substrings of just over half its
length. Identical windows have the same anchor, and about a dozen adjacent windows share one. Each
block of documents reports its anchors and receives those that occur in multiple documents. Only the
text around those anchors is sent downstream. Each shared anchor has a home, its first reported
position in the corpus, which determines its lane (the partition key). All anchors in a duplicated
passage have the same home, so the passage is routed to that lane as one contiguous piece.

Hashes are used only for routing. A collision sends more text downstream but never changes results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm import arrays, frames
from payflow.llm.arrays import CELL_BYTES, GOLDEN_RATIO_64
from payflow.llm.frames import KEY
from payflow.session import get_shuffle_partitions

_BLOCK_BYTES = 4 << 20
_LOCALITY_BYTES = 512
# Target occurrences of one anchor per lane. More frequent anchors are salted across several lanes.
_OCCURRENCES_PER_LANE = 128
# The anchor never changes in periodic text. Capping segment length lets it be salted as well.
_MAX_SEGMENT_WINDOWS = 4096
_SCAN_WINDOWS = 8 * _MAX_SEGMENT_WINDOWS

_REPORT_SCHEMA = (
    "bucket int, reporter int, tags binary, places binary, loads binary, shared binary"
)
_REPLY_SCHEMA = "reporter int, anchors binary, homes binary, split_bits binary"
_PIECE_SCHEMA = "lane long, split boolean, doc_rank long, text_hash long, start long, content binary"


def find_shared_pieces(documents: DataFrame, window: int) -> DataFrame:
    """Return the pieces of text whose ``window``-byte windows may also occur in another document.

    The result has ``lane``, ``split``, the document key, ``start`` and ``content``. Each candidate
    window is in exactly one piece. Identical windows share a lane unless marked ``split``.
    """
    texts_df = frames.select_with_key(documents, frames.text_bytes().alias("content"))
    texts_df = texts_df.filter(F.length("content") >= window)
    total_bytes = texts_df.agg(F.sum(F.length("content"))).first()[0] or 0
    spark = documents.sparkSession
    min_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(min_blocks, get_shuffle_partitions(spark))
    router = _AnchorRouter(
        window, math.ceil(min_blocks / num_partitions) * num_partitions
    )

    def repartition_by_id(df: DataFrame, id_column: str) -> DataFrame:
        # Assign IDs round-robin. With few IDs per task, hashing would double the load on some.
        return df.repartitionById(num_partitions, F.col(id_column))

    block_id = F.pmod(F.xxhash64(*KEY), F.lit(router.blocks)).cast("int")
    blocks_df = repartition_by_id(
        texts_df.withColumn("block", block_id), "block"
    ).dropDuplicates(["block", *KEY])
    reports_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: router.report(block), _REPORT_SCHEMA
    )
    replies_df = (
        repartition_by_id(reports_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(_route_shared_anchors, _REPLY_SCHEMA)
    )
    cogrouped = blocks_df.groupBy("block").cogroup(
        repartition_by_id(replies_df, "reporter").groupBy("reporter")
    )
    return cogrouped.applyInArrow(
        lambda block, replies: router.cut(block, replies), _PIECE_SCHEMA
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor within one document."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    texts: np.ndarray

    def pick(self, indexer: np.ndarray) -> _Segments:
        return _Segments(*(field[indexer] for field in self))


@dataclass(frozen=True)
class _AnchorRouter:
    """Computes each block's anchors and assigns the text around shared anchors to lanes.

    An anchor packs a bucket ID and a 32-bit tag. There are as many buckets as blocks.
    """

    window: int
    blocks: int

    def report(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct anchors, packed into one row per bucket."""
        block = _sort_block(block)
        segments = self._segments(*arrays.unpack(block["content"]))
        segments = segments.pick(segments.anchors.argsort())
        run_starts, _ = arrays.find_runs(segments.anchors)
        anchors = segments.anchors[run_starts]
        positions = np.minimum.reduceat(segments.starts, run_starts) // _LOCALITY_BYTES
        loads = np.add.reduceat(1 + segments.windows // self.window, run_starts)
        is_shared = np.minimum.reduceat(
            segments.texts, run_starts
        ) < np.maximum.reduceat(segments.texts, run_starts)

        bucket_starts, bucket_sizes = arrays.find_runs(anchors >> 32)
        bounds = arrays.lengths_to_bounds(bucket_sizes)
        return pa.table(
            {
                "bucket": (anchors[bucket_starts] >> 32).astype(np.int32),
                "reporter": np.full(
                    len(bucket_starts), block["block"][0].as_py(), np.int32
                ),
                "tags": arrays.pack(anchors.astype(np.uint32), bounds),
                "places": arrays.pack(positions.astype(np.uint16), bounds),
                "loads": arrays.pack(loads.astype(np.uint32), bounds),
                "shared": arrays.pack(is_shared.view(np.uint8), bounds),
            }
        )

    def cut(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Extract the text around shared anchors, merging adjacent segments in the same lane."""
        block = _sort_block(block)
        data, bounds = arrays.unpack(block["content"])
        segments = self._segments(data, bounds)
        shared_anchors = arrays.KeyIndex(
            arrays.mix64(arrays.unpack(replies["anchors"], np.int64)[0])
        )
        reply_indices = shared_anchors.find(arrays.mix64(segments.anchors))
        segments = segments.pick(reply_indices >= 0)
        reply_indices = reply_indices[reply_indices >= 0]

        home_positions = arrays.unpack(replies["homes"], np.int64)[0][reply_indices]
        lane_counts = (
            np.uint64(1) << arrays.unpack(replies["split_bits"])[0][reply_indices]
        )
        salts = (
            block["block"][0].as_py() << 32 | segments.starts // _MAX_SEGMENT_WINDOWS
        )
        lanes = (
            arrays.mix64(home_positions)
            + lane_counts
            + arrays.mix64(salts) % lane_counts
        ).view(np.int64)

        ends = segments.starts + segments.windows
        breaks = (lanes[1:] != lanes[:-1]) | (segments.starts[1:] != ends[:-1])
        run_starts, run_lengths = arrays.runs_from_breaks(breaks, len(lanes))
        starts = segments.starts[run_starts]
        doc_indices = segments.texts[run_starts]
        stops = ends[run_starts + run_lengths - 1] + self.window - 1
        content = [data[start:stop].tobytes() for start, stop in zip(starts, stops)]
        return pa.table(
            {
                "lane": lanes[run_starts],
                "split": lane_counts[run_starts] > 1,
                **{name: block[name].take(doc_indices) for name in KEY},
                "start": starts - bounds[doc_indices],
                "content": pa.array(content, pa.binary()),
            }
        )

    def _segments(self, data: np.ndarray, bounds: np.ndarray) -> _Segments:
        num_windows = len(data) - self.window + 1
        cells = arrays.sliding_cells(data)
        start_limits = bounds[1:] - self.window + 1
        is_start = np.zeros(len(data) + 1, bool)
        is_start[::_MAX_SEGMENT_WINDOWS] = is_start[bounds] = is_start[start_limits] = (
            True
        )
        min_hashes = []
        for start in range(0, num_windows, _SCAN_WINDOWS):
            stop = min(start + _SCAN_WINDOWS, num_windows)
            hashes = self._least_hashes(cells[start : stop + self.window - CELL_BYTES])
            is_start[start + 1 : stop] |= hashes[1:] != hashes[:-1]
            min_hashes.append(hashes.compress(is_start[start:stop]))

        starts = np.flatnonzero(is_start[:num_windows])
        doc_indices = arrays.parent_indices(np.diff(starts.searchsorted(bounds)))
        anchors = arrays.mix64(np.concatenate(min_hashes)) % np.uint64(
            self.blocks << 32
        )
        segments = _Segments(
            anchors.view(np.int64),
            starts,
            np.diff(starts, append=num_windows),
            doc_indices,
        )
        return segments.pick(starts < start_limits[doc_indices])

    def _least_hashes(self, cells: np.ndarray) -> np.ndarray:
        substring_length = max(CELL_BYTES, self.window * 3 // 5)
        cells = cells * GOLDEN_RATIO_64
        cells ^= cells >> 32
        hashes = np.zeros(len(cells) - substring_length + CELL_BYTES, np.uint64)
        for offset in arrays.cell_offsets(substring_length):
            hashes += cells[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        num_covered = 1
        num_substrings = self.window - substring_length + 1
        while num_covered < num_substrings:
            step = min(num_covered, num_substrings - num_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered += step
        return hashes


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort by document key so position-based homes and lanes are stable across task retries."""
    return block.sort_by([(name, "ascending") for name in KEY])


def _route_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each reporting block's shared anchors in this bucket, with their routing metadata."""
    tags, bounds = arrays.unpack(reports["tags"], np.uint32)
    block_ids = reports["reporter"].to_numpy().astype(np.int64).repeat(np.diff(bounds))
    positions = block_ids << 16 | arrays.unpack(reports["places"], np.uint16)[0]
    order = tags.astype(np.int64).argsort()
    run_starts, block_counts = arrays.find_runs(tags[order])
    anchor_indices = np.empty(len(tags), np.int64)
    anchor_indices[order] = arrays.parent_indices(block_counts)

    home_positions = np.minimum.reduceat(positions[order], run_starts)
    loads = np.bincount(anchor_indices, arrays.unpack(reports["loads"], np.uint32)[0])
    shared_indices = np.flatnonzero(
        (block_counts > 1)[anchor_indices] | arrays.unpack(reports["shared"], bool)[0]
    )
    anchor_indices = anchor_indices[shared_indices]
    bounds = shared_indices.searchsorted(bounds)
    split_bits = np.ceil(
        np.log2(np.maximum(loads[anchor_indices] / _OCCURRENCES_PER_LANE, 1))
    )
    anchors = reports["bucket"][0].as_py() << 32 | tags[shared_indices].astype(np.int64)
    replies = {
        "reporter": reports["reporter"],
        "anchors": arrays.pack(anchors, bounds),
        "homes": arrays.pack(home_positions[anchor_indices], bounds),
        "split_bits": arrays.pack(split_bits.astype(np.uint8), bounds),
    }
    return pa.table(replies).filter(np.diff(bounds) > 0)
