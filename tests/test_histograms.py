"""Test per-block histogram aggregation for gradient boosting and the number of row scans it requires."""

from __future__ import annotations

import numpy as np
import pytest

from platewise.model import histograms
from platewise.model.histograms import Block, HistogramPass, Tree

N_BINS = [257, 257, 40, 257, 256, 5, 4, 4, 13, 3, 2]


def _block(n_rows: int) -> Block:
    rng = np.random.default_rng(n_rows)
    bins = np.array([rng.integers(n_bins, size=n_rows) for n_bins in N_BINS], np.uint16)
    sampling_keys = rng.integers(1 << 32, size=n_rows, dtype=np.uint32)
    return Block(
        bins,
        sampling_keys,
        rng.integers(-histograms.LABEL_UNITS, histograms.LABEL_UNITS, n_rows),
    )


def _random_tree(tree_id: int, depth: int) -> Tree:
    rng, levels = np.random.default_rng(tree_id), []
    for level in range(depth):
        split_features = rng.integers(len(N_BINS), size=1 << level)
        first_bins = rng.integers(np.take(N_BINS, split_features))
        levels.append(
            np.array(
                [
                    split_features,
                    first_bins,
                    rng.integers(
                        np.maximum(first_bins - 1, 0), np.take(N_BINS, split_features)
                    ),
                ]
            )
        )
    candidate_features = dict.fromkeys(
        sorted(rng.permutation(len(N_BINS))[:9].tolist())
    )
    return Tree(
        tree_id,
        rng.integers(1 << 32, dtype=np.uint32) | 1,
        int(0.85 * 2**32),
        candidate_features,
        tuple(levels),
    )


def _traverse_tree(tree: Tree, row: np.ndarray) -> int:
    node = 0
    for level in tree.levels:
        feature, first_bin, last_bin = level[:, node]
        node = 2 * node + int(first_bin <= row[feature] <= last_bin)
    return node


def _sums(histogram_pass: HistogramPass, block: Block) -> dict[int, np.ndarray]:
    rows = (
        batch.to_pylist()[0]
        for batch in histogram_pass.add_up(iter([block.to_arrow()]))
    )
    return {row["tree"]: histograms.deserialize_sums(row["sums"]) for row in rows}


def test_row_scans_are_shared_across_trees_and_features(monkeypatch):
    scans, add_at = [], histograms._add_at
    monkeypatch.setattr(
        histograms, "_add_at", lambda *args: scans.append(1) or add_at(*args)
    )
    block = _block(131)
    trees = [_random_tree(tree_id, tree_id % 6) for tree_id in range(60)]
    actual = _sums(HistogramPass([], trees, [], N_BINS, 1, 1.0), block)
    for tree in trees:
        expected = {
            feature: np.zeros((2, 1 << len(tree.levels), N_BINS[feature]), int)
            for feature in tree.choices
        }
        for row in np.flatnonzero(block.lots * tree.multiplier <= tree.max_lot):
            node = _traverse_tree(tree, block.bins[:, row])
            for feature, histogram in expected.items():
                histogram[:, node, block.bins[feature, row]] += 1, block.residuals[row]
        expected_flat = np.hstack(
            [histogram.reshape(2, -1) for histogram in expected.values()]
        ).ravel()
        np.testing.assert_array_equal(actual[tree.number], expected_flat)
    assert len(scans) < 0.4 * sum(len(tree.choices) for tree in trees)


def test_features_without_missing_values_produce_same_sums_in_fewer_scans(monkeypatch):
    scans, add_at = [], histograms._add_at
    monkeypatch.setattr(
        histograms, "_add_at", lambda *args: scans.append(1) or add_at(*args)
    )
    block = _block(500)
    non_null_features = range(3, len(N_BINS))
    for feature in non_null_features:
        block.bins[feature] %= N_BINS[feature] - 1
    histogram_pass = HistogramPass(
        [],
        [_random_tree(0, 5)._replace(choices=dict.fromkeys(range(len(N_BINS))))],
        [],
        N_BINS,
        1,
        1.0,
    )
    expected = _sums(histogram_pass, block)
    assert len(scans) == 7
    np.testing.assert_equal(
        _sums(histogram_pass._replace(complete=non_null_features), block), expected
    )
    assert len(scans) == 7 + 6


@pytest.mark.parametrize(
    ("n_rows", "depth"), [(1, 0), (64, 1), (1001, 6), (1001, 8), (300, 10)]
)
def test_batch_routing_matches_per_row_traversal(n_rows, depth):
    block = _block(n_rows)
    tree = _random_tree(depth, depth)
    assert list(histograms.RowRouter(block.bins, N_BINS).nodes(tree)) == [
        _traverse_tree(tree, row) for row in block.bins.T
    ]


@pytest.mark.parametrize("residual", [-histograms.LABEL_UNITS, histograms.LABEL_UNITS])
def test_full_block_of_extreme_residuals_does_not_overflow_single_bin(residual):
    n_rows = histograms.BLOCK_ROWS
    block = Block(
        np.zeros((1, n_rows), np.uint16),
        np.zeros(n_rows, np.uint32),
        np.full(n_rows, residual),
    )
    actual = _sums(
        HistogramPass([], [Tree(0, np.uint32(1), 0, {0: None})], [], [2], 1, 1.0), block
    )
    assert list(actual[0]) == [n_rows, 0, n_rows * residual, 0]


@pytest.mark.parametrize("sign", [-1, 1])
@pytest.mark.parametrize(
    ("n_rows", "residual", "added_as"),
    [
        (8191, (1 << 26) - 1, np.float64),
        (8193, 1, np.int64),
        (2048, histograms.LABEL_UNITS - 1, np.float64),
        (2049, histograms.LABEL_UNITS - 1, np.int64),
    ],
)
def test_sums_accumulate_in_float64_only_when_exact(
    monkeypatch, n_rows, residual, added_as, sign
):
    used_dtypes, add_at = [], histograms._add_at
    monkeypatch.setattr(
        histograms,
        "_add_at",
        lambda *args: used_dtypes.append(args[1].dtype) or add_at(*args),
    )
    block = Block(
        np.zeros((1, n_rows), np.uint16),
        np.zeros(n_rows, np.uint32),
        np.full(n_rows, sign * residual),
    )
    actual = _sums(
        HistogramPass([], [Tree(0, np.uint32(1), 0, {0: None})], [], [2], 1, 1.0), block
    )
    assert list(actual[0]) == [n_rows, 0, n_rows * sign * residual, 0]
    assert used_dtypes == [added_as]
