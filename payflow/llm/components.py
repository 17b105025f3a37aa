"""Connected components for distributed graphs and for small graphs within a single task."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.llm import frames


def connected_components(
    edges_df: DataFrame, max_edges_in_task: int = 100_000
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative node, as ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    minimum of itself and its neighbours in hash order, so every iteration shrinks the graph by a
    constant fraction regardless of topology. The first iteration orders by node ID, which resolves
    stars centred on their smallest node in one pass. Neighbours are aggregated map-side and never
    collected. Once the contracted graph is small enough, it is labelled in a single task.
    """
    edges_df = edges_df.toDF("node", "other")
    mappings = []
    for iteration in itertools.count():
        mappings.append(
            frames.materialize(_find_min_neighbours(edges_df, iteration), "merges")
        )
        edges_df = frames.materialize(_contract_edges(edges_df, mappings[-1]), "edges")
        if edges_df.count() <= max_edges_in_task:
            break

    labels_df = edges_df.repartition(1).mapInArrow(
        _label_small_graph, "node long, component long"
    )
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "later"), "component", "left"
        )
        final_label = F.coalesce("later", "component").alias("component")
        labels_df = frames.materialize(joined_df.select("node", final_label), "labels")
    return labels_df


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``size`` - 1."""
    roots = np.arange(size)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        nodes, endpoints = np.unique(
            np.stack(pa.concat_batches(edge_batches).columns), return_inverse=True
        )
        roots = find_component_roots(len(nodes), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _find_min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(column_name: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), column_name) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(column_name).alias("node"))

    min_endpoint = F.least(build_sort_key("node"), build_sort_key("other")).alias(
        "first"
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    mapped_df = edges_df.join(mapping_df.toDF("node", "one"), "node")
    mapped_df = mapped_df.join(mapping_df.toDF("other", "two"), "other").filter(
        F.col("one") != F.col("two")
    )
    endpoints = (
        F.greatest("one", "two").alias("node"),
        F.least("one", "two").alias("other"),
    )
    return mapped_df.select(*endpoints).distinct()
