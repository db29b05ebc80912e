"""Brute-force reference implementations for verifying the optimized model code."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Container, Mapping
from itertools import combinations

from platewise.model.encoding import CATEGORICAL, Slot
from platewise.model.ensemble import TreeModel


def slot_value(slot: Slot, row: Mapping) -> float | None:
    value = row[slot.source_column]
    if slot.kind == CATEGORICAL:
        return float(value == slot.category)
    return (
        None
        if value is None or math.isnan(value)
        else (value - slot.center) / slot.spread
    )


class BruteForceModel:
    """Reference model that traverses each tree row by row and computes Shapley values by enumerating coalitions."""

    def __init__(self, model: TreeModel):
        self.slots = {slot.slot: slot for slot in model.encoding.slots}
        self.trees = [
            nodes.set_index("node").to_dict("index")
            for _, nodes in model.nodes.groupby("tree")
        ]

    def _worth(
        self, tree: Mapping, row: Mapping, coalition: Container[int], node_id: int = 0
    ) -> float:
        node = tree[node_id]
        if node["slot"] == -1:
            return node["leaf_value"]
        left = node["left_node"]
        right = node["right_node"]
        if node["slot"] not in coalition:
            weighted_values = (
                tree[child]["cover"] * self._worth(tree, row, coalition, child)
                for child in (left, right)
            )
            return sum(weighted_values) / node["cover"]
        return self._worth(tree, row, coalition, self._child(node, row))

    def _child(self, node: Mapping, row: Mapping) -> int:
        value = slot_value(self.slots[node["slot"]], row)
        goes_left = (
            node["missing_left"] if value is None else value <= node["threshold"]
        )
        return node["left_node" if goes_left else "right_node"]

    def leaf(self, tree: Mapping, row: Mapping, node_id: int = 0) -> int:
        return (
            node_id
            if tree[node_id]["slot"] == -1
            else self.leaf(tree, row, self._child(tree[node_id], row))
        )

    def base(self) -> float:
        return sum(self._worth(tree, {}, ()) for tree in self.trees)

    def predict(self, row: Mapping) -> float:
        return sum(self._worth(tree, row, self.slots) for tree in self.trees)

    def shap(self, row: Mapping) -> dict[int, float]:
        shap_values = dict.fromkeys(self.slots, 0.0)
        for tree in self.trees:
            features = {node["slot"] for node in tree.values()} - {-1}
            coalitions = (
                frozenset(subset)
                for size in range(len(features) + 1)
                for subset in combinations(features, size)
            )
            coalition_values = {
                coalition: self._worth(tree, row, coalition) for coalition in coalitions
            }
            for coalition in coalition_values:
                for feature in features - coalition:
                    weight = 1 / (
                        len(features) * math.comb(len(features) - 1, len(coalition))
                    )
                    shap_values[feature] += weight * (
                        coalition_values[coalition | {feature}]
                        - coalition_values[coalition]
                    )
        return shap_values

    def shap_by_input(self, row: Mapping) -> dict[str, float]:
        totals = defaultdict(float)
        for slot, value in self.shap(row).items():
            totals[self.slots[slot].source_column] += value
        return dict(totals)

    def interactions_by_input(self, row: Mapping) -> dict[tuple[str, str], float]:
        effects = defaultdict(
            float,
            {(name, name): value for name, value in self.shap_by_input(row).items()},
        )
        for tree in self.trees:
            features = {node["slot"] for node in tree.values()} - {-1}
            for feature_i, feature_j in combinations(features, 2):
                col_a, col_b = sorted(
                    self.slots[slot].source_column for slot in (feature_i, feature_j)
                )
                other_features = features - {feature_i, feature_j}
                for coalition in (
                    set(subset)
                    for size in range(len(other_features) + 1)
                    for subset in combinations(other_features, size)
                ):
                    with_both, with_i, with_j, with_neither = (
                        self._worth(tree, row, coalition | added)
                        for added in (
                            {feature_i, feature_j},
                            {feature_i},
                            {feature_j},
                            set(),
                        )
                    )
                    weight = (col_a != col_b) / (
                        2
                        * (len(other_features) + 1)
                        * math.comb(len(other_features), len(coalition))
                    )
                    for pair, sign in (
                        ((col_a, col_b), 1),
                        ((col_a, col_a), -1),
                        ((col_b, col_b), -1),
                    ):
                        effects[pair] += (
                            sign * weight * (with_both - with_i - with_j + with_neither)
                        )
        return effects


def assign_folds_greedily(
    group_sizes: Mapping[int, int], n_folds: int
) -> dict[int, int]:
    """Assign each group, largest first, to the currently smallest fold."""
    fold_sizes, fold_by_group = [0] * n_folds, {}
    for group in sorted(
        group_sizes, key=lambda group: (group_sizes[group], group), reverse=True
    ):
        fold_by_group[group] = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold_by_group[group]] += group_sizes[group]
    return fold_by_group
