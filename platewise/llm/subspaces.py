"""Geometric primitives for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity >= t are at most ``sqrt(2 - 2t)`` apart. Their squared distance is the sum of the
squared distances in each block of coordinates, so at least one block is within its proportional budget. A random
rotation is applied first to spread the variance evenly across blocks, which makes every block a selective filter.

Rotated coordinates are quantized to integers small enough for exact addition and multiplication in double precision.
All tasks therefore agree on the first block in which a pair is within budget, and only that block emits the pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

from platewise.llm.batches import expand_ranges

_SCALE = float(1 << 24)
_ROTATION_SEED = 0
_STRIP_ROWS = 256
# Finer cells would be narrower than the search radius and would only increase replication.
_MAX_HALVINGS_PER_AXIS = 2


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, rescaling them first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product, using two extra columns to add the squared norms."""
    left = np.column_stack([-2 * left, (left * left).sum(axis=1), np.ones(len(left))])
    return (
        left
        @ np.column_stack([right, np.ones(len(right)), (right * right).sum(axis=1)]).T
    )


class Subspaces:
    """Random rotation, coordinate blocks and per-block squared distance budgets for vectors of a given dimension."""

    def __init__(self, n_dims: int, block_dims: int, min_cosine: float) -> None:
        self.n_dims, self.min_cosine = n_dims, min_cosine
        q, r = np.linalg.qr(
            np.random.default_rng(_ROTATION_SEED).normal(size=(n_dims, n_dims))
        )
        self._rotation = np.rint(q * np.sign(np.diag(r)) * _SCALE)
        splits = np.array_split(np.arange(n_dims), math.ceil(n_dims / block_dims))
        self.blocks = [slice(axes[0], axes[-1] + 1) for axes in splits]
        # Pad the radius for rounding error, which is less than two units per dimension for each vector.
        radius = math.sqrt(2 - 2 * min_cosine) * _SCALE + 4 * n_dims
        self.budgets = [radius**2 * len(axes) / n_dims for axes in splits]

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors and quantize them to integer coordinates."""
        return np.rint(np.rint(unit_vectors * _SCALE) @ self._rotation / _SCALE)

    def cells(
        self, points: np.ndarray, block: int, grid_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign a block's points to a grid bisected ``grid_depth`` times. Return row indices, cell ids and home flags.

        A point's home cell is the one containing it. The point is also replicated to each higher-numbered cell within
        its budget, so two nearby points share exactly one cell that is the home cell of either.
        """
        n_axes = points.shape[1]
        distribution = NormalDist(0, _SCALE / math.sqrt(self.n_dims))
        rows = np.arange(len(points))
        remaining_budget = np.full(len(points), self.budgets[block])
        home_cells = cells = np.zeros(len(points), np.int64)
        for axis in range(min(grid_depth, n_axes)):
            n_bins = 1 << min(
                math.ceil((grid_depth - axis) / n_axes), _MAX_HALVINGS_PER_AXIS
            )
            quantiles = np.rint(
                [distribution.inv_cdf(bin_idx / n_bins) for bin_idx in range(1, n_bins)]
            )
            values = points[rows, axis]
            radius = np.sqrt(remaining_budget) + 1
            range_idx, bins = expand_ranges(
                quantiles.searchsorted(values - radius),
                quantiles.searchsorted(values + radius) + 1,
            )
            bin_edges = np.concatenate([[-np.inf], quantiles, [np.inf]])
            deltas = (
                np.clip(values[range_idx], bin_edges[bins], bin_edges[bins + 1])
                - values[range_idx]
            )
            rows = rows[range_idx]
            cells = cells[range_idx] * n_bins + bins
            remaining_budget = np.maximum(remaining_budget[range_idx] - deltas**2, 0)
            home_cells = home_cells * n_bins + np.searchsorted(
                quantiles, points[:, axis]
            )
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]

    def range_join(
        self,
        points: np.ndarray,
        block: int,
        in_home_cell: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield a tile's pairs within the block's budget as row indices, column indices and a boolean match matrix.

        Points are swept along one axis, so each is compared only with subsequent points within the search radius.
        """
        order = np.argsort(points[:, -1])
        sweep_coords = points[order, -1]
        ends = np.searchsorted(
            sweep_coords, sweep_coords + math.sqrt(self.budgets[block]) + 1
        )
        for start in range(0, len(order), _STRIP_ROWS):
            rows = order[start : start + _STRIP_ROWS]
            columns = order[start : ends[start + len(rows) - 1]]
            is_match = np.triu(
                _squared_distances(points[rows], points[columns])
                <= self.budgets[block],
                1,
            )
            is_match &= (in_home_cell[rows, None] | in_home_cell[columns]) & (
                sides[rows, None] == -sides[columns]
            )
            if (row_mask := is_match.any(axis=1)).any():
                column_mask = is_match.any(axis=0)
                yield rows[row_mask], columns[column_mask], is_match[row_mask][
                    :, column_mask
                ]

    def links(
        self,
        vectors: np.ndarray,
        block: int,
        in_home_cell: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the :meth:`range_join` pairs that no earlier block finds and whose exact cosine meets ``min_cosine``."""
        unit_vectors = normalize_rows(vectors)
        rotated = self.rotate(unit_vectors)
        for rows, columns, is_candidate in self.range_join(
            rotated[:, self.blocks[block]], block, in_home_cell, sides
        ):
            for axes, budget in zip(self.blocks[:block], self.budgets, strict=False):
                if is_candidate.any():
                    is_candidate &= (
                        _squared_distances(rotated[rows, axes], rotated[columns, axes])
                        > budget
                    )
            if is_candidate.any():
                yield rows, columns, is_candidate & (
                    unit_vectors[rows] @ unit_vectors[columns].T >= self.min_cosine
                )
