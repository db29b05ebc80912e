"""Exact near-duplicate detection by cosine similarity, using a subspace pigeonhole join.

Each block of the rotated vectors is range-joined on a grid, shuffling only that block's coordinates. Full vectors
are then joined back to the candidate rows for verification. Identical vectors are deduplicated before the join,
skewed cells are split into tiles, and tasks emit counts and a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    exists,
    greatest,
    isnull,
    lit,
    log2,
    size,
    when,
)

from platewise.llm.batches import to_list_array
from platewise.llm.components import connected_components, build_star_forest
from platewise.llm.subspaces import Subspaces, normalize_rows
from platewise.llm.tiles import partition_into_tiles, iter_tile_batches
from platewise.operators.joins import Lookup
from platewise.workspace import materialize

MIN_COSINE = 0.98
BLOCK_DIMS = 8
CELL_ROWS = 4096
_CELL_KEYS = ("group", "block", "cell")
_CELL_ASSIGNMENT_SCHEMA = (
    "id bigint, group bigint, n_dims int, block int, cell bigint, at_home boolean"
)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def _find_spanning_edges(
    rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return forests spanning an adjacency matrix. If it is dense, each node's first edge is nearly sufficient."""
    first_columns = np.where(
        adjacency.any(axis=1), columns[adjacency.argmax(axis=1)], rows
    )
    first_rows = np.where(
        adjacency.any(axis=0), rows[adjacency.argmax(axis=0)], columns
    )
    nodes, roots = build_star_forest(
        np.append(rows, columns), np.append(first_columns, first_rows)
    )
    left, right = np.nonzero(
        adjacency
        & (roots[nodes.searchsorted(rows), None] != roots[nodes.searchsorted(columns)])
    )
    return [(nodes, roots), build_star_forest(rows[left], columns[right])]


@dataclass(frozen=True)
class _SimilarityJoinSteps:
    """The executor-side steps of the join: cell assignment, candidate filtering and verification."""

    min_cosine: float
    block_dims: int
    _spaces: dict[int, Subspaces] = field(default_factory=dict)

    def _space(self, n_dims: int) -> Subspaces:
        if n_dims not in self._spaces:
            self._spaces[n_dims] = Subspaces(n_dims, self.block_dims, self.min_cosine)
        return self._spaces[n_dims]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each block of each vector to its own grid cell and to the neighbouring cells it probes."""
        for batch in batches:
            grid_shapes = np.column_stack([batch["n_dims"], batch["halvings"]])
            for n_dims, grid_depth in np.unique(grid_shapes, axis=0).tolist():
                sub_batch, space = batch.filter(
                    (grid_shapes == (n_dims, grid_depth)).all(axis=1)
                ), self._space(n_dims)
                rotated = space.rotate(normalize_rows(_to_matrix(sub_batch["vector"])))
                for block, axes in enumerate(space.blocks):
                    rows, cells, is_home_cell = space.cells(
                        rotated[:, axes], block, grid_depth
                    )
                    points = rotated[rows, axes].astype(np.int32)
                    columns = {
                        name: sub_batch[name].take(rows)
                        for name in ("id", "group", "n_dims")
                    }
                    columns |= {
                        "block": np.full(len(rows), block, np.int32),
                        "cell": cells,
                        "at_home": is_home_cell,
                    }
                    columns["point"] = to_list_array(
                        points.ravel(), np.arange(len(rows) + 1) * points.shape[1]
                    )
                    yield pa.record_batch(columns)

    def _tile_setting(
        self, tile: pa.RecordBatch
    ) -> tuple[Subspaces, tuple[int, np.ndarray, np.ndarray]]:
        row_flags = (
            tile["at_home"].to_numpy(zero_copy_only=False),
            tile["side"].to_numpy(),
        )
        return self._space(tile["n_dims"][0].as_py()), (
            tile["block"][0].as_py(),
            *row_flags,
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep only the rows that have a candidate match in their tile."""
        for tiles, offsets in iter_tile_batches(batches, _CELL_KEYS):
            has_candidate = np.zeros(len(tiles), bool)
            for start, end in pairwise(offsets):
                space, join_args = self._tile_setting(tile := tiles[start:end])
                for rows, columns, _ in space.range_join(
                    _to_matrix(tile["point"]), *join_args
                ):
                    has_candidate[start + rows] = has_candidate[start + columns] = True
            yield tiles.drop_columns("point").filter(has_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the match count and minimum connected id for each vector with verified matches in a tile."""
        for tiles, offsets in iter_tile_batches(batches, _CELL_KEYS):
            ids = tiles["id"].to_numpy()
            n_copies = tiles["n_copies"].to_numpy()
            n_links = np.zeros(len(tiles), np.int64)
            forests = [(ids, ids)]
            for start, end in pairwise(offsets):
                space, join_args = self._tile_setting(tile := tiles[start:end])
                for rows, columns, adjacency in space.links(
                    _to_matrix(tile["vector"]), *join_args
                ):
                    rows, columns = start + rows, start + columns
                    n_links[rows] += adjacency @ n_copies[columns]
                    n_links[columns] += n_copies[rows] @ adjacency
                    forests += _find_spanning_edges(ids[rows], ids[columns], adjacency)
            nodes, roots = build_star_forest(
                *map(np.concatenate, zip(*forests, strict=True))
            )
            edges = {
                "node": ids,
                "parent": roots[np.searchsorted(nodes, ids)],
                "n_links": n_links,
            }
            yield pa.record_batch(edges).filter(n_links > 0)


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is finite, nonzero and free of nulls. Spark orders NaN above infinity."""
    low = array_min(vector)
    high = array_max(vector)
    is_finite = (low > float("-inf")) & (high < float("inf"))
    return is_finite & ((low != 0) | (high != 0)) & ~exists(vector, isnull)


def _build_similarity_edges(
    distinct_vectors: DataFrame, steps: _SimilarityJoinSteps, cell_rows: int
) -> DataFrame:
    """Return ``node``, ``parent`` and ``n_links`` rows. Summing ``n_links`` per node gives its match count."""
    groups = distinct_vectors.groupBy("label", "n_dims").agg(
        F.min("id").alias("group"), count("*").alias("n_vectors")
    )
    grouped = Lookup.computed(groups.filter(col("n_vectors") > 1)).attach(
        distinct_vectors, ["label", "n_dims"]
    )
    grid_depth = greatest(ceil(log2(col("n_vectors") / cell_rows)), lit(0)).alias(
        "halvings"
    )
    vectors = grouped.select("id", "group", "n_dims", grid_depth, "vector")
    # Cells also receive rows replicated from their neighbours, so the skew threshold is twice the target size.
    assignments = partition_into_tiles(
        vectors.mapInArrow(steps.place, f"{_CELL_ASSIGNMENT_SCHEMA}, point array<int>"),
        _CELL_KEYS,
        2 * cell_rows,
    )
    filtered = assignments.mapInArrow(
        steps.screen, f"{_CELL_ASSIGNMENT_SCHEMA}, tile bigint, side tinyint"
    )
    candidates = filtered.join(
        distinct_vectors.select("id", "vector", "n_copies").hint("merge"), "id"
    )
    tiles = candidates.repartition(*_CELL_KEYS, "tile").sortWithinPartitions(
        *_CELL_KEYS, "tile"
    )
    return materialize(
        tiles.mapInArrow(steps.verify, "node bigint, parent bigint, n_links bigint")
    )


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dims: int = BLOCK_DIMS,
    cell_rows: int = CELL_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Match vectors with the same label whose double-precision cosine similarity is at least ``min_cosine``.

    Returns each row's integer id, ``n_links`` (the number of other rows it matches directly), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id). If ``label_column`` is None, all
    vectors are compared. ``block_dims`` and ``cell_rows`` (the target grid cell size) affect only performance.

    A row has no matches if its id, label or vector is null, or if the vector is empty, zero, or contains a null or
    non-finite value. Rows with a null id have no component and are kept. Vectors of different dimensions never
    match. Duplicate rows match each other, and empty input returns an empty result. The threshold is inclusive,
    and other columns are not read.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    label = col(label_column) if label_column else lit(0)
    vector = col(vector_column)
    is_valid = col(id_column).isNotNull() & label.isNotNull() & _is_valid_vector(vector)
    rows = embeddings.select(
        col(id_column).cast("bigint").alias("id"),
        label.alias("label"),
        when(is_valid, vector).alias("vector"),
    )
    distinct_vectors = materialize(
        rows.filter(col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
        .withColumn("n_dims", size("vector"))
    )
    edges = _build_similarity_edges(
        distinct_vectors, _SimilarityJoinSteps(min_cosine, block_dims), cell_rows
    )
    components = connected_components(edges.select("node", "parent"))
    by_node = edges.unionByName(components, allowMissingColumns=True).groupBy("node")
    node_lookup = Lookup.computed(
        by_node.agg(
            F.sum("n_links").alias("n_links"), F.min("component").alias("component")
        )
    )

    duplicates = distinct_vectors.filter(col("n_copies") > 1).select(
        "label", "vector", col("id").alias("first_id"), "n_copies"
    )
    members = Lookup.computed(duplicates).attach(rows, ["label", "vector"], "left")
    members = members.select("id", "n_copies", coalesce("first_id", "id").alias("node"))
    component_id = coalesce("component", "node")
    return node_lookup.attach(members, "node", "left").select(
        col("id").alias(id_column),
        (coalesce("n_links", lit(0)) + coalesce(col("n_copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
