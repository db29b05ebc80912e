"""Executor-side NumPy kernels for a fitted model: tree scoring and SHAP values.

An ensemble written as nested CASE expressions is already slower at 60 trees, so each Arrow batch is
evaluated with vectorized operations instead. Both kernels take one array per input feature, in the compact
encoding, with NaN for missing values.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WORD = 64
_TREES_PER_BLOCK = 128
_ROWS_PER_PASS = 128
_MAX_TABULATED_DEPTH = 7


class Split(NamedTuple):
    """An internal node's condition on feature ``source``. An indicator split tests whether it equals ``slot``."""

    slot: int
    source: int
    indicator: bool
    threshold: float
    missing_left: bool

    def goes_left(self, encoded: np.ndarray) -> np.ndarray:
        if self.indicator:
            return (encoded == self.slot) <= self.threshold
        return (
            ~(encoded > self.threshold)
            if self.missing_left
            else encoded <= self.threshold
        )


class Node(NamedTuple):
    """A decision tree node. Leaves have no split."""

    cover: float
    value: float
    split: Split | None = None
    children: tuple[Node, ...] = ()

    @property
    def depth(self) -> int:
        return max((child.depth + 1 for child in self.children), default=0)


def build_trees(nodes: Mapping[str, np.ndarray]) -> list[Node]:
    """Build trees from node table columns, which must include ``source`` and ``indicator``, and return the roots."""
    rows = (
        dict(zip(nodes, values))
        for values in zip(*(column.tolist() for column in nodes.values()))
    )
    rows_by_id = {(row["tree"], row["node"]): row for row in rows}

    def build_subtree(tree: int, node: int) -> Node:
        row = rows_by_id[tree, node]
        if row["slot"] < 0:
            return Node(row["cover"], row["leaf_value"])
        split = Split(*(row[field] for field in Split._fields))
        return Node(
            row["cover"],
            0.0,
            split,
            (
                build_subtree(tree, row["left_node"]),
                build_subtree(tree, row["right_node"]),
            ),
        )

    return [build_subtree(tree, node) for tree, node in rows_by_id if node == 0]


def to_numpy(batch: pa.Array | tuple[pa.Array, ...]) -> list[np.ndarray]:
    """Convert an Arrow batch to NumPy columns. Spark passes a single column as an array rather than a tuple."""
    return [
        column.to_numpy(zero_copy_only=False)
        for column in (batch if isinstance(batch, tuple) else [batch])
    ]


def columns_to_list_array(columns: Sequence[np.ndarray]) -> pa.ListArray:
    """Combine columns into an Arrow list array with one list of values per row."""
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
    )


class Scorer:
    """Computes predictions without tree traversal (Lucchese et al., "QuickScorer", SIGIR 2015).

    Each leaf is one bit. A lookup table maps a feature value to a bitmask of reachable leaves across all
    trees at once. Intersecting the masks of all features identifies the exit leaf of each tree.
    """

    def __init__(self, roots: Sequence[Node]):
        starts = range(0, len(roots), _TREES_PER_BLOCK)
        self._blocks = [
            self._index(roots[start : start + _TREES_PER_BLOCK]) for start in starts
        ]

    def __call__(
        self, columns: Sequence[np.ndarray], scenarios: Sequence[Sequence[int]]
    ) -> np.ndarray:
        """Return one array of predictions per scenario. A scenario maps each feature to an index in ``columns``."""
        predictions = np.zeros((len(scenarios), len(columns[0])))
        for all_leaves, leaf_values, tables in self._blocks:
            column_tables = {
                scenario[source]: tables[source]
                for scenario in scenarios
                for source in tables
            }
            bins = {
                column: np.searchsorted(edges, columns[column])
                for column, (edges, _) in column_tables.items()
            }
            word_offsets = np.arange(len(all_leaves)) * (_WORD + 1)
            for start in range(0, len(columns[0]), _ROWS_PER_PASS):
                rows = slice(start, start + _ROWS_PER_PASS)
                masks = {
                    column: table.take(bins[column][rows], axis=0)
                    for column, (_, table) in column_tables.items()
                }
                for totals, scenario in zip(predictions[:, rows], scenarios):
                    reachable = np.tile(all_leaves, (len(totals), 1))
                    for source in tables:
                        reachable &= masks[scenario[source]]
                    totals += leaf_values.take(
                        word_offsets + np.bitwise_count(reachable - 1)
                    ).sum(axis=1)
        return predictions

    @staticmethod
    def _index(roots: Sequence[Node]) -> tuple[np.ndarray, np.ndarray, dict]:
        """Assign leaves to bits, aligning each tree to a 64-bit word, and build each feature's bitmask table."""
        leaves: list[float] = []
        splits_by_source: dict[int, list[tuple[Split, slice, slice]]] = {}

        def flatten(node: Node) -> slice:
            start = len(leaves)
            if node.split is None:
                leaves.append(node.value)
            else:
                splits_by_source.setdefault(node.split.source, []).append(
                    (node.split, *map(flatten, node.children))
                )
            return slice(start, len(leaves))

        for root in roots:
            leaves.extend([np.nan] * (-flatten(root).stop % _WORD))
        is_leaf = ~np.isnan(leaves)

        tables = {}
        for source, splits in splits_by_source.items():
            # Values between two edges have the same split outcomes as the upper edge; NaN sorts last.
            cuts = [
                (split.slot - 1, split.slot) if split.indicator else (split.threshold,)
                for split, *_ in splits
            ]
            edges = np.union1d(np.concatenate(cuts), np.inf)
            bin_values = np.append(edges, np.nan)
            reachable = np.tile(is_leaf, (len(bin_values), 1))
            for split, left_leaves, right_leaves in splits:
                goes_left = split.goes_left(bin_values)
                reachable[~goes_left, left_leaves] = reachable[
                    goes_left, right_leaves
                ] = False
            tables[source] = edges, _pack_bits(reachable)
        # A word with no bits set selects the 65th value, which is zero padding.
        return (
            _pack_bits(is_leaf),
            np.pad(np.reshape(leaves, (-1, _WORD)), ((0, 0), (0, 1))).ravel(),
            tables,
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


class _PathEdge(NamedTuple):
    """An edge on a decision path, with the fraction of the parent's training rows that followed it."""

    slot: int
    went_left: bool
    share: float


class Explainer:
    """Computes exact path-dependent SHAP values (Lundberg, Erion and Lee, 2018).

    A leaf's contribution depends only on a row's outcomes at its ancestor splits. Contributions are
    precomputed for all outcomes (Yang, "Fast TreeSHAP", 2021), so a row costs one lookup per small subtree.
    """

    def __init__(self, roots: Sequence[Node], slots: Sequence[int]):
        self._slots = slots
        points, weights = np.polynomial.legendre.leggauss(
            (max((root.depth for root in roots), default=0) + 2) // 2
        )
        self._points = (points[:, None, None] + 1) / 2
        self._weights = weights[:, None, None] / 2
        self._visits = [visit for root in roots for visit in self._plan(root, ())]

    def __call__(self, features: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return one array of attributions per slot."""
        attributions = {slot: np.zeros(len(features[0])) for slot in self._slots}
        goes_left = cache(lambda split: split.goes_left(features[split.source]))
        outcomes, codes = [], [0]
        for depth, split, leaves, table in self._visits:
            outcomes[depth:] = [goes_left(split)]
            codes[depth + 1 :] = [2 * codes[depth] + outcomes[depth].view(np.uint8)]
            if table:
                code = codes[-1].astype(np.intp)
                for slot, shap_by_code in table.items():
                    attributions[slot] += shap_by_code.take(code)
            elif leaves:
                for slot, shap_by_row in self._shapley_values(leaves, outcomes).items():
                    attributions[slot] += shap_by_row
        return list(attributions.values())

    def _plan(self, node: Node, path: tuple[_PathEdge, ...]) -> list[tuple]:
        """List the splits depth-first, each with its leaf children and, within the depth limit, their lookup table."""
        if node.split is None:
            return []
        branches = [
            (
                child,
                (
                    *path,
                    _PathEdge(node.split.slot, went_left, child.cover / node.cover),
                ),
            )
            for child, went_left in zip(node.children, (True, False))
        ]
        leaves = [
            (child.value, child_path)
            for child, child_path in branches
            if child.split is None
        ]
        table = None
        if leaves and len(path) < _MAX_TABULATED_DEPTH:
            all_outcomes = np.indices([2] * (len(path) + 1)).reshape(len(path) + 1, -1)
            table = self._shapley_values(leaves, all_outcomes == 1)
        descendants = (
            visit
            for child, child_path in branches
            for visit in self._plan(child, child_path)
        )
        visits = [(len(path), node.split, leaves, table), *descendants]
        return (
            self._merged(visits)
            if 1 < len(visits) <= _MAX_TABULATED_DEPTH - len(path)
            else visits
        )

    @staticmethod
    def _merged(visits: Sequence[tuple]) -> list[tuple]:
        """Flatten a subtree's splits into a chain whose last entry holds one lookup table for all their outcomes."""
        root_depth, merged = visits[0][0], {}
        axes = list(range(root_depth))
        n_axes = root_depth + len(visits)
        for axis, (depth, _, _, table) in enumerate(visits, root_depth):
            axes[depth:] = [axis]
            shape = [1 + (dim in axes) for dim in range(n_axes)]
            codes = np.broadcast_to(
                np.arange(1 << len(axes)).reshape(shape), [2] * n_axes
            ).ravel()
            merged |= {
                slot: merged.get(slot, 0.0) + shap_by_code[codes]
                for slot, shap_by_code in (table or {}).items()
            }
        return [
            (axis, visit[1], [], merged if axis == n_axes - 1 else None)
            for axis, visit in enumerate(visits, root_depth)
        ]

    def _shapley_values(
        self, leaves: Sequence[tuple], outcomes: Sequence[np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Compute sibling leaves' SHAP values per slot. ``outcomes[d]`` marks the cases that go left at depth ``d``.

        A leaf's weight is the product over its slots of ``follows_path`` if the slot is known, else ``cover_ratio``.
        The Shapley values of such a game are integrals of a polynomial, which Gauss quadrature evaluates exactly.
        """
        total = 0.0
        for slots, value, delta, factors in self._games(leaves, outcomes):
            total += (
                value
                * delta
                * (self._weights * factors.prod(axis=1, keepdims=True) / factors).sum(
                    axis=0
                )
            )
        return dict(zip(slots, total))

    def _games(
        self, leaves: Sequence[tuple], outcomes: Sequence[np.ndarray]
    ) -> Iterator[tuple]:
        """Yield each leaf's slots, value, factor change when a slot is known, and factors at each quadrature point."""
        slots = sorted({edge.slot for edge in leaves[0][1]})
        for value, path in leaves:
            cover_ratio = np.ones((len(slots), 1))
            follows_path = np.ones((len(slots), len(outcomes[0])), dtype=bool)
            for edge, outcome in zip(path, outcomes):
                cover_ratio[slots.index(edge.slot)] *= edge.share
                follows_path[slots.index(edge.slot)] &= outcome == edge.went_left
            delta = follows_path - cover_ratio
            yield slots, value, delta, cover_ratio + self._points * delta


class InteractionExplainer(Explainer):
    """Computes exact SHAP interaction values, summed over the slots of each feature pair.

    ``sources`` maps each slot to its feature. A feature's main effect is its attribution minus its interactions.
    """

    def __init__(
        self,
        roots: Sequence[Node],
        sources: Mapping[int, str],
        pairs: Sequence[tuple[str, str]],
    ):
        self._sources = sources
        super().__init__(roots, pairs)

    def _shapley_values(
        self, leaves: Sequence[tuple], outcomes: Sequence[np.ndarray]
    ) -> dict[tuple, np.ndarray]:
        effects = defaultdict(float)
        for slot, attribution in super()._shapley_values(leaves, outcomes).items():
            effects[self._sources[slot], self._sources[slot]] += attribution
        for slots, value, delta, factors in self._games(leaves, outcomes):
            integrand = self._weights[:, 0] * factors.prod(axis=1)
            ratios = delta / factors
            for i, j in combinations(range(len(slots)), 2):
                first, second = sorted(
                    (self._sources[slots[i]], self._sources[slots[j]])
                )
                if first != second:
                    half_interaction = (
                        value
                        / 2
                        * (integrand * ratios[:, i] * ratios[:, j]).sum(axis=0)
                    )
                    effects[first, second] += half_interaction
                    effects[first, first] -= half_interaction
                    effects[second, second] -= half_interaction
        return effects
