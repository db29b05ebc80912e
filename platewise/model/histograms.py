"""Executor-side gradient boosting: residual histograms by node and bin, and best-split search.

Residuals are fixed-point integers. Their sums are exact in any order, so training is reproducible on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCKS = "bins binary, lots binary, residuals binary"
SUMS = "tree int, sums binary"
BLOCK_ROWS = 1 << 16
LABEL_UNITS = 1 << 28

# Pack the row count into the high bits and the residual sum into the low bits, so one addition updates both.
_COUNT_SHIFT = 46
# Doubles accumulate faster than integers and stay exact as long as the sum fits in the significand.
_DOUBLE_DIGITS = 53
_DOUBLE_COUNT_SHIFT = 40
# Multiple trees and features share a joint histogram as long as it fits in the CPU cache.
_MAX_JOINT_NODES = 100
_MAX_JOINT_BINS = 300
_STORED_AS = (np.uint16, np.uint32, np.int32)
# An empty bin range routes no rows to the right child.
_NO_SPLIT = np.array([[0], [1], [0]])


class Block(NamedTuple):
    """A block of training rows: binned features, random sampling keys (``lots``) and residuals."""

    bins: np.ndarray
    lots: np.ndarray
    residuals: np.ndarray

    @classmethod
    def read_all(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            bins, sample_keys, residuals = (
                np.frombuffer(cell.as_buffer(), dtype)
                for cell, dtype in zip(row, _STORED_AS)
            )
            yield cls(
                bins.reshape(-1, len(sample_keys)),
                sample_keys,
                residuals.astype(np.int64),
            )

    def to_arrow(self) -> pa.RecordBatch:
        columns = (
            [values.astype(dtype, copy=False).tobytes()]
            for values, dtype in zip(self, _STORED_AS)
        )
        return pa.record_batch(dict(zip(self._fields, columns)))

    def after(self, trees: Sequence[Tree], router: RowRouter) -> Block:
        """Return a new block with the finished trees' predictions subtracted from the residuals."""
        residuals = self.residuals.copy()
        for tree in trees:
            residuals -= tree.steps.take(router.nodes(tree), mode="clip")
        return self._replace(residuals=residuals)


class RowRouter:
    """Routes a block's rows through trees 64 at a time, evaluating each split as a bitset intersection."""

    def __init__(self, bins: np.ndarray, n_bins: Sequence[int]):
        self._n_rows = bins.shape[1]
        self._starts = np.cumsum([0, *(width + 1 for width in n_bins)]).tolist()
        # For each feature and bin, a bitset of the rows in that bin or higher. Each bit doubles the bins covered.
        self._at_least = np.empty(
            (self._starts[-1], math.ceil(self._n_rows / 64)), np.uint64
        )
        padded = np.pad(bins, ((0, 0), (0, -self._n_rows % 64)))
        for values, bitsets in zip(
            padded, np.split(self._at_least, self._starts[1:-1]), strict=True
        ):
            bitsets[0] = ~np.uint64(0)
            for mask in (1 << bit for bit in range((len(bitsets) - 1).bit_length())):
                has_bit = np.packbits((values & mask) != 0).view(np.uint64)
                upper = bitsets[mask : 2 * mask]
                np.bitwise_and(bitsets[: len(upper)], has_bit, out=upper)
                bitsets[:mask] |= has_bit
        self._sets = list(self._at_least)
        self._members = np.empty((0, 0), np.uint64)
        self._highest = bins.max(axis=1).tolist()

    def _within(self, source: int, first_bin: int, last_bin: int) -> np.ndarray:
        """Return the bitset of rows whose bin for feature ``source`` is in the given inclusive range."""
        start = self._starts[source]
        from_first = self._sets[start + first_bin]
        return (
            from_first
            if last_bin >= self._highest[source]
            else from_first ^ self._sets[start + last_bin + 1]
        )

    def nodes(self, tree: Tree) -> np.ndarray:
        """Return the index of the node that each row reaches after the last level of splits."""
        if len(self._members) < tree.n_nodes:
            self._members = np.empty((tree.n_nodes, self._at_least.shape[1]), np.uint64)
        bitsets = self._members
        bitsets[0] = self._at_least[0]
        # Left children overwrite their parents in ``bitsets`` and right children are appended, so no bitset is moved.
        nodes = np.zeros(self._n_rows, np.min_scalar_type(tree.n_nodes))
        order = np.zeros(1, np.intp)
        for level in tree.levels:
            parents = bitsets[: len(order)]
            right = bitsets[len(order) : 2 * len(order)]
            for parent, child, split in zip(parents, right, level.T[order].tolist()):
                np.bitwise_and(parent, self._within(*split), child)
            if 2 * len(order) < tree.n_nodes:
                parents ^= right
            nodes = nodes + nodes
            nodes += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=self._n_rows
            )
            order = np.concatenate([2 * order, 2 * order + 1])
        return nodes


class Tree(NamedTuple):
    """A decision tree grown level by level.

    A row is sampled if its sampling key times ``multiplier`` is at most ``max_lot``. ``choices`` maps each candidate
    feature to None if numeric, or to its candidate categories. Each level is a 3-row array with a column per node:
    the split feature, and the first and last bin routed right. ``steps`` holds the leaf values of a finished tree.
    """

    number: int
    multiplier: np.uint32
    max_lot: int
    choices: Mapping[int, np.ndarray | None]
    levels: tuple[np.ndarray, ...] = ()
    steps: np.ndarray | None = None

    @property
    def n_nodes(self) -> int:
        """The number of nodes below the last level of splits."""
        return 1 << len(self.levels)

    def in_sample(self, nodes: np.ndarray, sample_keys: np.ndarray) -> np.ndarray:
        """Return each row's 1-based node index, or 0 if the row is not in this tree's sample."""
        return (nodes + 1) * (sample_keys * self.multiplier <= self.max_lot).view(
            np.uint8
        )


def build_blocks(
    batches: Iterator[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (features, sampling key, residual) into blocks. Missing values go in each feature's last bin."""

    def encode_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        *features, sample_keys, residuals = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        bins = [
            np.append(cuts, np.inf).searchsorted(values)
            for cuts, values in zip(edges, features, strict=True)
        ]
        return Block(
            np.array(bins, np.uint16), sample_keys.astype(np.uint32), residuals
        ).to_arrow()

    buffered = []
    for chunk in (
        batch.slice(i, BLOCK_ROWS)
        for batch in batches
        for i in range(0, len(batch), BLOCK_ROWS)
    ):
        if sum(map(len, buffered)) + len(chunk) > BLOCK_ROWS:
            yield encode_block(buffered)
            buffered = []
        buffered.append(chunk)
    if buffered:
        yield encode_block(buffered)


class HistogramPass(NamedTuple):
    """One pass over the data that adds a level to growing trees and computes leaf statistics for fully grown ones.

    ``complete`` lists the features with no missing values. They need no missing-value bin, so more fit in a histogram.
    """

    unapplied: Sequence[Tree]
    growing: Sequence[Tree]
    full_grown: Sequence[Tree]
    n_bins: Sequence[int]
    min_leaf_rows: int
    leaf_penalty: float
    complete: Collection[int] = ()

    @property
    def _used_bins(self) -> list[int]:
        return [
            width - (source in self.complete)
            for source, width in enumerate(self.n_bins)
        ]

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a task's blocks into partial sums for each tree."""
        bundles = _bundle_features(
            [tree.n_nodes + 1 for tree in self.growing], _MAX_JOINT_NODES
        )
        tree_groups = [[self.growing[index] for index in bundle] for bundle in bundles]
        totals = _accumulate_totals(
            sums
            for block in Block.read_all(batches)
            for sums in self._sums(block, tree_groups)
        )
        growing = {tree.number: tree for tree in self.growing}
        for tree_id, sums in totals.items():
            yield _serialize_sums(
                tree_id,
                self._by_input(growing[tree_id], sums) if tree_id in growing else sums,
            )

    def decide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge partial sums and yield each growing tree's next level or each fully grown tree's totals."""
        rows = (row for batch in batches for row in zip(*batch.columns))
        totals = _accumulate_totals(
            (tree.as_py(), deserialize_sums(sums.as_py())) for tree, sums in rows
        )
        growing = {tree.number: tree for tree in self.growing}
        for tree_id, sums in totals.items():
            yield _serialize_sums(
                tree_id,
                (
                    self._best_splits(growing[tree_id], sums)
                    if tree_id in growing
                    else sums
                ),
            )

    def _sums(
        self, block: Block, tree_groups: Sequence[Sequence[Tree]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        router = RowRouter(block.bins, self.n_bins)
        block = block.after(self.unapplied, router)
        yield from self._histograms(block, router, tree_groups)
        yield from self._leaf_sums(block, router)

    def _histograms(
        self, block: Block, router: RowRouter, tree_groups: Sequence[Sequence[Tree]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's row counts and residual sums by node and by the joint bin of each feature bundle.

        Scanning rows dominates the cost, so each scan aggregates over the nodes of a group of trees and the bins of
        several features at once. Each tree's histogram is a marginal of that joint table.
        """
        used_bins = self._used_bins
        bundles = _bundle_features(used_bins, _MAX_JOINT_BINS)
        sizes = [[used_bins[source] for source in sources] for sources in bundles]
        joint_bins = [
            _joint_bin_index(block.bins[sources], shape)
            for sources, shape in zip(bundles, sizes)
        ]
        weights, shifts = zip(*_pack_counts_and_residuals(block.residuals, joint_bins))
        widths = [math.prod(shape) for shape in sizes]
        starts = np.cumsum([0, *widths])
        shifts = np.repeat(shifts, widths)
        cells = np.empty(len(block.lots), np.intp)
        for trees in tree_groups:
            node_dims = [tree.n_nodes + 1 for tree in trees]
            joint_nodes = _joint_bin_index(
                [tree.in_sample(router.nodes(tree), block.lots) for tree in trees],
                node_dims,
            )
            joint_nodes = joint_nodes.astype(
                np.min_scalar_type(math.prod(node_dims) * max(widths))
            )
            histograms = [
                np.zeros((tree.n_nodes, starts[-1]), np.int64) for tree in trees
            ]
            for sources, bins, packed, start, width in zip(
                bundles, joint_bins, weights, starts, widths
            ):
                if not any(
                    source in tree.choices for tree in trees for source in sources
                ):
                    continue
                cells[:] = joint_nodes * width + bins
                table = _add_at(cells, packed, math.prod(node_dims) * width).reshape(
                    *node_dims, width
                )
                for axis, histogram in enumerate(histograms):
                    histogram[:, start : start + width] = _marginalize(
                        table, axis, len(trees)
                    )[1:]
            for tree, histogram in zip(trees, histograms):
                yield tree.number, _unpack_counts_and_residuals(histogram, shifts)

    def _by_input(self, tree: Tree, sums: np.ndarray) -> np.ndarray:
        """Unbundle row counts and residual sums by feature, node and bin. Runs once per task rather than per block."""
        used_bins = self._used_bins
        histograms = {
            source: np.zeros((2 * tree.n_nodes, self.n_bins[source]), np.int64)
            for source in tree.choices
        }
        for sources in _bundle_features(used_bins, _MAX_JOINT_BINS):
            shape = [used_bins[source] for source in sources]
            table, sums = np.split(sums, [math.prod(shape)], axis=2)
            # Make nodes the innermost axis so that marginalizing sums long contiguous runs.
            table = np.ascontiguousarray(table.reshape(2 * tree.n_nodes, -1).T).reshape(
                *shape, -1
            )
            for axis, source in enumerate(sources):
                if source in histograms:
                    histograms[source][:, : shape[axis]] = _marginalize(
                        table, axis, len(shape)
                    ).T
        return np.hstack(
            [table.reshape(2, -1) for table in histograms.values()]
        ).ravel()

    def _leaf_sums(
        self, block: Block, router: RowRouter
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield row counts and residual sums by leaf, followed by leaf co-occurrence counts with each earlier tree."""
        prior_leaves = []
        cells = np.empty(len(block.lots), np.intp)
        weights = block.residuals + (1 << _COUNT_SHIFT)
        for tree in self.full_grown:
            leaves = router.nodes(tree)
            n_leaves = tree.n_nodes
            cooccurrences = []
            cells[:] = sampled = tree.in_sample(leaves, block.lots)
            leaf_stats = _unpack_counts_and_residuals(
                _add_at(cells, weights, n_leaves + 1)[1:], _COUNT_SHIFT
            )
            offsets = (
                sampled.astype(np.min_scalar_type((n_leaves + 1) * n_leaves)) * n_leaves
            )
            for other_leaves in prior_leaves:
                cells[:] = offsets + other_leaves
                cooccurrences.append(
                    np.bincount(cells, minlength=(n_leaves + 1) * n_leaves)[n_leaves:]
                )
            yield tree.number, np.concatenate([*leaf_stats, *cooccurrences])
            prior_leaves.append(leaves.astype(offsets.dtype))

    def _best_splits(self, tree: Tree, sums: np.ndarray) -> np.ndarray:
        """Return the split per node that most reduces regularized squared error. If there is none, all rows go left."""
        n_nodes = tree.n_nodes
        ends = np.cumsum([n_nodes * self.n_bins[source] for source in tree.choices])
        histograms = [
            hist.reshape(2, n_nodes, -1)
            for hist in np.split(sums.reshape(2, -1), ends[:-1], axis=1)
        ]
        candidates = [
            c
            for feature, hist in zip(tree.choices.items(), histograms)
            for c in _candidate_splits(*feature, hist)
        ]
        splits = np.hstack([_NO_SPLIT, *(splits for splits, _ in candidates)])
        right = np.concatenate(
            [np.zeros((2, n_nodes, 1)), *(right for _, right in candidates)], axis=2
        )
        parent = histograms[0].sum(axis=2, keepdims=True).astype(float)
        left = parent - right
        gains = self._worth(left) + self._worth(right) - self._worth(parent)
        gains *= np.minimum(left[0], right[0]) >= max(self.min_leaf_rows, 1)
        return splits[:, gains.argmax(axis=1)]

    def _worth(self, node_stats: np.ndarray) -> np.ndarray:
        n_rows, residuals = node_stats
        return residuals * residuals / np.maximum(n_rows + self.leaf_penalty, 1)


def _candidate_splits(
    source: int, categories: np.ndarray | None, sums: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a feature's candidate splits, in the layout of a tree level, with their right-child sums for every node.

    Categorical splits route one category right. Numeric splits route values above a threshold right, NaNs either way.
    """
    if categories is not None:
        yield np.array(
            [np.full(len(categories), source), categories, categories]
        ), sums[:, :, categories]
        return
    missing_bin = sums.shape[2] - 1
    splits = np.full((3, missing_bin - 1), [[source], [0], [missing_bin - 1]])
    splits[1] = np.arange(missing_bin - 1, 0, -1)
    right_sums = sums[:, :, missing_bin - 1 : 0 : -1].cumsum(axis=2)
    yield splits, right_sums
    if sums[0, :, missing_bin].any():
        yield splits + [[0], [0], [1]], right_sums + sums[:, :, missing_bin:]


def _bundle_features(sizes: Sequence[int], max_product: int) -> list[list[int]]:
    """Bundle the indices of ``sizes`` by first-fit decreasing, with ``max_product`` limiting each size product."""
    bundles = []
    for index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        for bundle in bundles:
            if (
                math.prod(sizes[member] for member in bundle) * sizes[index]
                <= max_product
            ):
                bundle.append(index)
                break
        else:
            bundles.append([index])
    return bundles


def _joint_bin_index(codes: Sequence[np.ndarray], sizes: Sequence[int]) -> np.ndarray:
    """Combine each row's codes into a flat index into an array of shape ``sizes``."""
    flat_index = codes[0].astype(np.min_scalar_type(math.prod(sizes)))
    for code, size in zip(codes[1:], sizes[1:]):
        flat_index *= size
        flat_index += code
    return flat_index


def _marginalize(table: np.ndarray, *keep_axes: int) -> np.ndarray:
    sum_axes = tuple(axis for axis in range(table.ndim) if axis not in keep_axes)
    return table.sum(axis=sum_axes) if sum_axes else table


def _pack_counts_and_residuals(
    residuals: np.ndarray, joint_bins: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, int]]:
    """For each bundle, yield every row's count and residual packed into one number, and the count's bit offset.

    Uses doubles if neither the count nor the residual sum of any bin can overflow its bit field.
    """
    as_doubles = residuals + float(1 << _DOUBLE_COUNT_SHIFT)
    as_integers = residuals + (1 << _COUNT_SHIFT)
    sum_limit = 1 << _DOUBLE_COUNT_SHIFT - 1
    count_limit = 1 << _DOUBLE_DIGITS - _DOUBLE_COUNT_SHIFT
    row_bounds = np.maximum(np.abs(residuals), sum_limit / count_limit)
    for bins in joint_bins:
        fits_double = np.bincount(bins, row_bounds).max() < sum_limit
        yield (
            (as_doubles, _DOUBLE_COUNT_SHIFT)
            if fits_double
            else (as_integers, _COUNT_SHIFT)
        )


def _add_at(cells: np.ndarray, weights: np.ndarray, n_cells: int) -> np.ndarray:
    if weights.dtype == np.float64:
        return np.bincount(cells, weights, n_cells)
    sums = np.zeros(n_cells, np.int64)
    np.add.at(sums, cells, weights)
    return sums


def _unpack_counts_and_residuals(
    packed: np.ndarray, shift: np.ndarray | int
) -> np.ndarray:
    counts, residuals = unpacked = np.empty((2, *packed.shape), np.int64)
    np.right_shift(np.add(packed, 1 << shift - 1, residuals), shift, counts)
    np.subtract(packed, np.left_shift(counts, shift, residuals), residuals)
    return unpacked


def _accumulate_totals(
    partial_sums: Iterator[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    totals = {}
    for tree_id, sums in partial_sums:
        if tree_id in totals:
            totals[tree_id] += sums
        else:
            totals[tree_id] = sums.copy()
    return totals


def _serialize_sums(tree_id: int, sums: np.ndarray) -> pa.RecordBatch:
    # Sums are mostly zero bytes, so compressing them is cheaper than copying them uncompressed into the shuffle.
    payload = sums.nbytes.to_bytes(8, "little") + pa.compress(
        sums.tobytes(), "lz4", asbytes=True
    )
    return pa.record_batch(
        {
            "tree": pa.array([tree_id], pa.int32()),
            "sums": pa.array([payload], pa.binary()),
        }
    )


def deserialize_sums(payload: bytes) -> np.ndarray:
    """Decompress the payload of a ``SUMS`` row into an int64 array."""
    return np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "lz4"),
        np.int64,
    )
