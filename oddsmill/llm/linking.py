"""Connected components, and exact similarity search between components that share a bucket."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.components import connected_components
from oddsmill.operators.joins import sort_merge_join, skew_join
from oddsmill.session import write_out
from oddsmill.sources.tables import empty_dataframe

EDGE_SCHEMA = "low long, high long"
EDGES_PER_TASK = 1_000_000

BLOCK_SHINGLES = 400_000
"""Approximate number of shingles per block (one side of a tile)."""

_SET_OVERHEAD = 250
_MATRIX_COLUMNS = 4096


def meets_jaccard_threshold(intersection_size, size, other_size, threshold_pct: int):
    """Check whether Jaccard similarity is at least ``threshold_pct``; accepts arrays or columns."""
    return 100 * intersection_size >= threshold_pct * (
        size + other_size - intersection_size
    )


def build_spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a spanning forest linking each node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"low": nodes[roots][is_non_root], "high": nodes[is_non_root]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffered, num_edges = [batch], len(batch)
        while num_edges < EDGES_PER_TASK and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            num_edges += len(batch)
        yield build_spanning_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node reachable from it, as its ``component``.

    Each task first contracts bounded chunks of edges locally, to reduce passes over the full graph.
    """
    edges = write_out(edges.select("low", "high"))
    num_tasks = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    contracted = (
        edges.coalesce(num_tasks).mapInArrow(_contract_edges, EDGE_SCHEMA).distinct()
    )
    return write_out(connected_components(write_out(contracted)))


def _filter_cross_component_shingles(df: DataFrame, *aggregates) -> DataFrame:
    """Keep rows whose ``shingle`` occurs in multiple components, adding per-shingle aggregates."""
    is_cross_component = F.min("component") != F.max("component")
    shingle_stats = df.groupBy("shingle").agg(
        is_cross_component.alias("is_spread"), *aggregates
    )
    return skew_join(
        df, shingle_stats.filter("is_spread").drop("is_spread"), ["shingle"], "inner"
    )


def find_cross_component_edges(
    sets: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return edges connecting the components that contain similar sets.

    ``sets`` has the columns ``set_no``, ``component``, ``size`` and ``shingles``. The search is
    exact and never materializes candidate pairs as rows:

    1. Only shingles that occur in multiple components can be shared by a pair, so sets with too
       few of them are pruned. This eliminates texts that only share boilerplate.
    2. Prefix filtering: similar sets must share one of their rarest shingles, which partitions the
       remaining sets into neighborhoods.
    3. Each neighborhood is split into blocks, and a task multiplies two blocks' incidence matrices.
    """
    set_cols = ["set_no", "component", "size"]
    shingles = sets.select(*set_cols, F.explode("shingles").alias("shingle"))
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    candidates = write_out(
        _filter_cross_component_shingles(shingles, F.count("*").alias("holders"))
        .groupBy(*set_cols)
        .agg(rarest_first.alias("shingles"))
        .filter(f"100L * size(shingles) >= {threshold_pct} * size")
    )
    if not candidates.count():
        return empty_dataframe(sets.sparkSession, EDGE_SCHEMA)
    prefix_expr = f"slice(shingles, 1, int(size(shingles) - ({threshold_pct} * size + 99) DIV 100 + 1))"
    prefixes = candidates.selectExpr(
        "set_no", "component", f"explode({prefix_expr}) AS shingle"
    )
    prefix_matches = _filter_cross_component_shingles(
        prefixes, F.min("set_no").alias("low")
    )
    neighborhoods = find_connected_components(
        prefix_matches.selectExpr("low", "set_no AS high").distinct()
    )
    labeled_sets = sort_merge_join(
        candidates, neighborhoods.toDF("set_no", "neighbourhood"), ["set_no"]
    )
    tiles = _assign_tiles(labeled_sets, block_shingles).groupBy(
        "neighbourhood", "left", "right"
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold_pct), EDGE_SCHEMA
    )


def _assign_tiles(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each set to every tile (pair of blocks) that includes its ``block``.

    The largest component gets dedicated blocks that are never compared with each other, so a huge
    cluster of near-duplicates with a few outliers costs no more than scanning it.
    """
    weight = F.sum(F.size("shingles") + _SET_OVERHEAD).alias("weight")
    block_counts = (
        sets.groupBy("neighbourhood", "component")
        .agg(weight)
        .groupBy("neighbourhood")
        .agg(
            F.expr("max(struct(weight, component)).component AS largest"),
            F.expr(f"ceil(max(weight) / {block_shingles}) AS own_blocks"),
            F.expr(
                f"ceil((sum(weight) - max(weight)) / {block_shingles}) AS mixed_blocks"
            ),
        )
    )
    block_expr = """if(component = largest,
        mixed_blocks + pmod(xxhash64(set_no), own_blocks), pmod(xxhash64(set_no), mixed_blocks))"""
    partners_expr = (
        "sequence(0L, mixed_blocks + if(component = largest, 0, own_blocks) - 1)"
    )
    return (
        skew_join(sets, block_counts, ["neighbourhood"], "inner")
        .selectExpr(
            *sets.columns,
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS left", "greatest(block, partner) AS right"
        )
    )


def _find_tile_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    sides = [
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    ]
    shingle_lists = [side["shingles"].combine_chunks() for side in sides]
    entries = [
        (array.value_parent_indices().to_numpy(), array.flatten().to_numpy())
        for array in shingle_lists
    ]
    shared_shingles = functools.reduce(
        np.intersect1d, (shingles for _, shingles in entries)
    )

    def build_incidence_matrix(side: int, columns: np.ndarray) -> np.ndarray:
        rows, shingles = entries[side]
        in_range = np.flatnonzero((shingles >= columns[0]) & (shingles <= columns[-1]))
        col_indices = np.searchsorted(columns, shingles[in_range])
        is_match = columns[col_indices] == shingles[in_range]
        matrix = np.zeros((len(sides[side]), len(columns)), np.float32)
        matrix[rows[in_range[is_match]], col_indices[is_match]] = 1
        return matrix

    intersection_sizes = np.zeros([len(side) for side in sides], np.int64)
    for start in range(0, len(shared_shingles), _MATRIX_COLUMNS):
        columns = shared_shingles[start : start + _MATRIX_COLUMNS]
        intersection_sizes += (
            build_incidence_matrix(0, columns) @ build_incidence_matrix(1, columns).T
        ).astype(np.int64)
    sizes, components = (
        [side[name].to_numpy() for side in sides] for name in ("size", "component")
    )
    is_similar = meets_jaccard_threshold(
        intersection_sizes, sizes[0][:, None], sizes[1], threshold_pct
    )
    left_indices, right_indices = np.nonzero(
        is_similar & (components[0][:, None] != components[1])
    )
    return pa.table(
        build_spanning_edges(components[0][left_indices], components[1][right_indices])
    )
