"""Test SHAP values computed from lookup tables that cover multiple tree splits."""

from __future__ import annotations

import numpy as np

from platewise.model import kernels
from platewise.model.kernels import Node, Split


def _random_subtree(
    rng: np.random.Generator, depth: int, cover: float, leaf_probability: float
) -> Node:
    if depth == 0 or rng.random() < leaf_probability:
        return Node(cover, rng.normal())
    feature = int(rng.integers(5))
    left_fraction = rng.uniform(0.1, 0.9)
    children = tuple(
        _random_subtree(rng, depth - 1, cover * fraction, leaf_probability)
        for fraction in (left_fraction, 1 - left_fraction)
    )
    return Node(
        cover,
        0.0,
        Split(feature, feature, False, rng.normal(), left_fraction < 0.5),
        children,
    )


def test_full_tree_uses_one_lookup_per_four_leaves():
    explainer = kernels.Explainer(
        [_random_subtree(np.random.default_rng(0), 6, 1000.0, 0.0)], range(5)
    )
    assert sum(bool(table) for *_, table in explainer._visits) == 16


def test_lookup_tables_match_per_row_shap_values_for_unbalanced_trees(monkeypatch):
    rng = np.random.default_rng(1)
    roots = [_random_subtree(rng, i % 10, 1000.0, 0.25) for i in range(40)]
    features = list(
        np.where(rng.random((5, 300)) < 0.1, np.nan, rng.normal(size=(5, 300)))
    )
    tabulated_shap = kernels.Explainer(roots, range(5))(features)
    monkeypatch.setattr(kernels, "_MAX_TABULATED_DEPTH", 0)
    np.testing.assert_allclose(
        tabulated_shap, kernels.Explainer(roots, range(5))(features), atol=1e-12
    )
