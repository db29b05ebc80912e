"""Exact low-dimensional k-nearest-neighbour search within groups of any size.

Large groups are spatially partitioned into tiles: bounding boxes with roughly equal point counts. Each query first
searches its own tile, then only those tiles that are closer than its k-th match. Each candidate is therefore shuffled
at most twice, and no task holds more than one tile in memory.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    xxhash64,
)

from platewise.functions.numeric import add_up
from platewise.operators.joins import Lookup
from platewise.schema import to_ddl
from platewise.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CANDIDATES = 256
TILE_ROWS = 400_000
_SAMPLES_PER_TILE = 200
_QUERY_BATCH_SIZE = 128


def _split_bounding_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray, max_points: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split a box into parts of at most ``max_points``. The last axis is a salt for duplicate points."""
    if len(points) <= max_points or not (extent := np.ptp(points, axis=0)).any():
        yield low, high
        return
    axis = extent[:-1].argmax() if extent[:-1].any() else len(extent) - 1
    values = points[:, axis]
    axis_mask = np.arange(len(extent)) == axis
    pivot = max(np.median(values), values[values > values.min()].min())
    yield from _split_bounding_box(
        points[values < pivot], low, np.where(axis_mask, pivot, high), max_points
    )
    yield from _split_bounding_box(
        points[values >= pivot], np.where(axis_mask, pivot, low), high, max_points
    )


def _compute_tile_bounds(
    points: DataFrame, axes: Sequence[str], tile_rows: int
) -> Lookup:
    """Compute tile bounds for groups that need multiple tiles. Bounds are sampled, but distances remain exact."""
    n_samples = min(_SAMPLES_PER_TILE, tile_rows)

    def split_group(sample: pa.Table) -> pa.Table:
        unbounded = np.full(len(axes), np.inf)
        low, high = zip(
            *_split_bounding_box(
                _to_matrix(sample, axes), -unbounded, unbounded, n_samples
            )
        )
        groups = [sample["group"][0].as_py()] * len(low)
        tiles = pa.table(
            {
                "group": groups,
                "tile": range(len(low)),
                "low": list(low),
                "high": list(high),
            }
        )
        return tiles if len(tiles) > 1 else tiles.slice(0, 0)

    sample = points.filter(
        pmod(xxhash64("id", "group"), lit(tile_rows)) < n_samples
    ).select("group", *axes)
    schema = "group bigint, tile bigint, low array<double>, high array<double>"
    return Lookup.computed(sample.groupBy("group").applyInArrow(split_group, schema))


def _to_matrix(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in axes])


def _find_k_nearest(
    queries: np.ndarray,
    candidates: np.ndarray,
    radii: np.ndarray,
    k: int,
    leaf_size: int,
) -> tuple:
    """Return squared distances and indices of each query's ``k`` nearest candidates within its radius (-1 if none).

    Candidates are indexed in a k-d tree. Each query scans its own leaf, then any leaf that could hold a closer match.
    """
    sq_dists = np.repeat(radii[:, None] ** 2, k, axis=1)
    indices = np.full((len(queries), k), -1)
    query_leaf = np.full(len(queries), -1)

    def update_top_k(query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        for batch in (
            query_idx[i : i + _QUERY_BATCH_SIZE]
            for i in range(0, len(query_idx), _QUERY_BATCH_SIZE)
        ):
            batch_sq_dists = sum(
                (q[:, None] - c[candidate_idx]) ** 2
                for q, c in zip(queries[batch].T, candidates.T)
            )
            nearest = batch_sq_dists.argpartition(
                min(k, len(candidate_idx)) - 1, axis=1
            )[:, :k]
            merged = np.hstack(
                [sq_dists[batch], np.take_along_axis(batch_sq_dists, nearest, axis=1)]
            )
            top_k = merged.argsort(axis=1, kind="stable")[:, :k]
            indices[batch] = np.take_along_axis(
                np.hstack([indices[batch], candidate_idx[nearest]]), top_k, axis=1
            )
            sq_dists[batch] = np.take_along_axis(merged, top_k, axis=1)

    def build_tree_and_seed_matches(
        query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple:
        points = np.array([values[candidate_idx] for values in candidates.T])
        low, high = points.min(axis=1), points.max(axis=1)
        if len(candidate_idx) <= leaf_size:
            update_top_k(query_idx, candidate_idx)
            query_leaf[query_idx] = candidate_idx[0]
            return low, high, candidate_idx, ()
        axis = (high - low).argmax()
        mid = len(candidate_idx) // 2
        candidate_idx = candidate_idx[points[axis].argpartition(mid)]
        is_left = queries[query_idx, axis] < candidates[candidate_idx[mid], axis]
        return (
            low,
            high,
            None,
            (
                build_tree_and_seed_matches(query_idx[is_left], candidate_idx[:mid]),
                build_tree_and_seed_matches(query_idx[~is_left], candidate_idx[mid:]),
            ),
        )

    def search_tree(
        query_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        candidate_idx: np.ndarray,
        children: tuple,
    ) -> None:
        points = queries.take(query_idx, axis=0)
        query_idx = query_idx[
            sum(deltas**2 for deltas in (points - points.clip(low, high)).T)
            < sq_dists[query_idx, -1]
        ]
        if not children:
            update_top_k(
                query_idx[query_leaf[query_idx] != candidate_idx[0]], candidate_idx
            )
        for child in children if len(query_idx) else ():
            search_tree(query_idx, *child)

    if len(queries) and len(candidates):
        search_tree(
            all_query_idx := np.arange(len(queries)),
            *build_tree_and_seed_matches(all_query_idx, np.arange(len(candidates))),
        )
    return sq_dists, indices


def _search_tiles(
    points: DataFrame, axes: Sequence[str], k: int, block_candidates: int
) -> DataFrame:
    """Find each query's matches in its tile, nearest first. ``reach`` is the search radius, null for candidates."""
    query_cols = ["id", "group", "tile", *axes]

    def search_tile(tile: pa.Table) -> pa.Table:
        masks = tile["reach"].is_valid(), tile["reach"].is_null()
        queries, candidates = (tile.filter(mask).sort_by("id") for mask in masks)
        radii = queries["reach"].to_numpy()
        sq_dists, indices = _find_k_nearest(
            _to_matrix(queries, axes),
            _to_matrix(candidates, axes),
            radii,
            k,
            block_candidates,
        )
        offsets = pa.array(
            np.append(0, (indices >= 0).sum(axis=1).cumsum()), pa.int32()
        )
        matches = (
            np.sqrt(sq_dists[indices >= 0]),
            candidates["id"].to_numpy()[indices[indices >= 0]],
        )
        match_arrays = [pa.ListArray.from_arrays(offsets, values) for values in matches]
        return pa.table(
            [*queries.select(query_cols).combine_chunks().columns, *match_arrays],
            [*query_cols, "distances", "match_ids"],
        )

    schema = f"{to_ddl(dict(points.select(*query_cols).dtypes))}, distances array<double>, match_ids array<bigint>"
    return (
        points.select(*query_cols, "reach")
        .groupBy("group", "tile")
        .applyInArrow(search_tile, schema)
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    coordinate_cols: Sequence[str],
    k: int,
    block_candidates: int = BLOCK_CANDIDATES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest candidates in each query's group as ``id``, ``place``, ``match_id`` and ``distance``.

    Both inputs need a unique integer ``id``, the ``group_cols`` and finite ``coordinate_cols``, and should be cheap to
    rescan. A query returns fewer than ``k`` rows only if its group has fewer than ``k`` candidates.
    """
    axes = [f"axis_{i}" for i in range(len(coordinate_cols))]
    query_points, candidate_points = (
        df.select(
            col("id").cast("bigint"),
            xxhash64(lit(0), *group_cols, *map(isnull, group_cols)).alias("group"),
            *(
                col(name).cast("double").alias(axis)
                for name, axis in zip(coordinate_cols, axes)
            ),
            F.hash("id").cast("double").alias("lot"),
            lit(radius).cast("double").alias("reach"),
        )
        for df, radius in ((queries, math.inf), (candidates, None))
    )
    points = query_points.unionByName(candidate_points)
    tiles = _compute_tile_bounds(points, [*axes, "lot"], tile_rows)
    axis_bounds = [
        (col("low")[i], col(axis), col("high")[i])
        for i, axis in enumerate([*axes, "lot"])
    ]
    is_inside = reduce(
        and_, ((low <= value) & (value < high) for low, value, high in axis_bounds)
    )
    tiled_points = tiles.attach(points, "group", "left").filter(
        isnull("tile") | is_inside
    )
    search = partial(_search_tiles, axes=axes, k=k, block_candidates=block_candidates)
    local_matches = materialize(search(tiled_points))

    tile_distance = sqrt(
        add_up(
            greatest(low - value, value - high, lit(0.0)) ** 2
            for low, value, high in axis_bounds[:-1]
        )
    )
    radius = coalesce(get("distances", k - 1), lit(math.inf)).alias("reach")
    query_tile_pairs = tiles.attach(
        local_matches.select("id", "group", col("tile").alias("home"), *axes, radius),
        "group",
    )
    cross_tile_queries = query_tile_pairs.filter(
        (col("tile") != col("home")) & (tile_distance < col("reach"))
    )
    tiled_candidates = tiled_points.filter(isnotnull("tile") & isnull("reach"))
    all_matches = local_matches.unionByName(
        search(
            cross_tile_queries.unionByName(tiled_candidates, allowMissingColumns=True)
        )
    )

    merged_matches = flatten(collect_list(arrays_zip("distances", "match_ids")))
    by_query = (
        all_matches.select("id", "distances", "match_ids")
        .filter(array_size("match_ids") > 0)
        .repartition("id")
    )
    top_k = by_query.groupBy("id").agg(
        F.slice(sort_array(merged_matches), 1, k).alias("matches")
    )
    return top_k.select("id", posexplode("matches").alias("position", "match")).select(
        "id",
        (col("position") + 1).alias("place"),
        col("match.match_ids").alias("match_id"),
        col("match.distances").alias("distance"),
    )
