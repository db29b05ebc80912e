"""Tests that queries with no SQL equivalent run on edge-case data and return one row per key.

Output values are checked in the tests for each analysis.
"""

from __future__ import annotations

import pytest

from platewise.queries import fitting, inspection, studies
from platewise.schema import COUNT_COLUMNS, PITCH_KEY


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (inspection.explain_model, ["slot"]),
        (inspection.shap_summary, ["slot"]),
        (inspection.beeswarm_sample, ["row_id", "feature"]),
        (inspection.batter_shap_drivers, ["batter", "source_column"]),
        (inspection.permutation_importance, ["source_column"]),
        (studies.best_count_policy, [*COUNT_COLUMNS, "zone_x", "zone_z"]),
        (studies.learned_action_values, PITCH_KEY),
        (fitting.infer_pitch_type, PITCH_KEY),
        (fitting.tune_boosted_trees, ["max_depth", "rate_percent"]),
    ],
)
def test_one_row_per_key(spark, awkward_dir, query, key):
    result = query(spark, awkward_dir).toArrow()
    assert result.group_by(list(key)).aggregate([]).num_rows == result.num_rows > 0
