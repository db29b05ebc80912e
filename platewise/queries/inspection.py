"""Queries for evaluating and explaining the model saved in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.numeric import nans_to_nulls
from platewise.jobs import modeling
from platewise.model.ensemble import TreeModel
from platewise.plans import cleaning, diagnostics, drift, explanations
from platewise.queries.feed import CLEAN_PITCHES_SQL, nan_to_null_sql
from platewise.queries.standings import PREDICTED_SQL, predicted_sql
from platewise.schema import FEATURES, LABEL, MEASUREMENT_COLUMNS, MODEL_INPUTS, PITCHES
from platewise.sources.tables import load, table_path
from platewise.workspace import scratch_folder

_PREDICTION_ERRORS_SQL = f"(SELECT *, prediction - decision_delta AS miss FROM {PREDICTED_SQL} WHERE NOT isnan(decision_delta))"


def _load_features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TreeModel]:
    return load(spark, data_dir, FEATURES), TreeModel.load(spark, data_dir)


def model_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics overall and by pitch type, count, handedness and action."""
    return diagnostics.error_slices(*_load_features_and_model(spark, data_dir))


MODEL_ERROR_SLICES_SQL = f"""
SELECT dimension, slice, count(*) AS n_rows, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT miss, unnest(['all', 'pitch_type', 'count', 'hands', 'action']) AS dimension,
        unnest(['all', pitch_type, balls || '-' || strikes, stand || '-' || p_throws, if(is_swing, 'swing', 'take')])
        AS slice
    FROM {_PREDICTION_ERRORS_SQL})
GROUP BY ALL
"""


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with labels by prediction decile."""
    return diagnostics.calibration(*_load_features_and_model(spark, data_dir))


MODEL_CALIBRATION_SQL = f"""
SELECT decile::INT AS decile, count(*) AS n_rows, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
    avg(prediction) AS mean_prediction, avg(decision_delta) AS mean_label,
    count(*) FILTER (decision_delta < 0) AS n_mistakes
FROM (SELECT *, 10 * (row_number() OVER (ORDER BY prediction, row_id) - 1) // count(*) OVER () + 1 AS decile
      FROM {_PREDICTION_ERRORS_SQL})
GROUP BY ALL
"""


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batter rankings by predicted and observed regret."""
    return diagnostics.ranking_agreement(*_load_features_and_model(spark, data_dir))


RANKING_AGREEMENT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(predicted_per100, 9) DESC, batter) AS predicted_place,
    row_number() OVER (ORDER BY round(observed_per100, 9) DESC, batter) AS observed_place,
    observed_place - predicted_place AS place_gap
FROM (
    SELECT batter, count(*) AS n_pitches, 100 * avg(prediction) AS predicted_per100,
        100 * avg(decision_delta) AS observed_per100
    FROM {_PREDICTION_ERRORS_SQL} GROUP BY batter HAVING n_pitches >= 1000)
"""


def what_if_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict counterfactual regret by pitch type, scoring every pitch in each of the 12 ball-strike counts."""
    return diagnostics.what_if_counts(*_load_features_and_model(spark, data_dir))


_COUNT_SCENARIOS_SQL = """
SELECT * REPLACE ((scenario // 3)::INT AS balls, (scenario % 3)::INT AS strikes)
FROM (SELECT *, unnest(range(12)) AS scenario FROM labeled_pitches)
"""
WHAT_IF_COUNTS_SQL = f"""
SELECT pitch_type, balls, strikes, count(*) AS n_pitches, avg(100 * prediction) AS what_if_per100, actual_per100
FROM {predicted_sql(_COUNT_SCENARIOS_SQL)}
JOIN (SELECT pitch_type, avg(100 * prediction) AS actual_per100 FROM {PREDICTED_SQL} GROUP BY ALL) USING (pitch_type)
GROUP BY ALL
"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in model error when each input is permuted across pitches."""
    return diagnostics.permutation_importance(
        *_load_features_and_model(spark, data_dir)
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-input distribution drift between each season's clean pitches and the feature table."""
    return drift.compute_input_drift(
        cleaning.clean_pitches(load(spark, data_dir, PITCHES)),
        load(spark, data_dir, FEATURES),
    )


def _bin_sql(name: str) -> str:
    if name not in MEASUREMENT_COLUMNS:
        return f"{name}::VARCHAR AS {name}"
    bin_edges_sql = f"""(SELECT [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)]
        FROM (SELECT list({name} ORDER BY {name}) AS ordered FROM labeled_pitches WHERE NOT isnan({name})))"""
    bin_index_sql = f"len([cut FOR cut IN {bin_edges_sql} IF cut < {name}])"
    return f"if(NOT isnan({name}), {bin_index_sql}::VARCHAR, 'missing') AS {name}"


INPUT_DRIFT_SQL = f"""
WITH both_sides AS (
    SELECT year(game_date)::INT AS season, * FROM ({CLEAN_PITCHES_SQL}) WHERE pitch_type IS NOT NULL
    UNION ALL BY NAME SELECT * FROM labeled_pitches),
shares AS (
    SELECT season, source_column, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY season, source_column) AS share
    FROM (SELECT season, {", ".join(map(_bin_sql, MODEL_INPUTS))} FROM both_sides)
    UNPIVOT (bin FOR source_column IN ({", ".join(MODEL_INPUTS)}))
    GROUP BY season, source_column, bin),
trained AS (
    SELECT unnest((SELECT list_distinct(list(season)) FROM shares)) AS season, source_column, bin, share AS expected
    FROM shares WHERE shares.season IS NULL)
SELECT season, source_column, sum(n)::BIGINT AS n_rows,
    sum(abs(coalesce(share, 0) - coalesce(expected, 0))) / 2 AS distance,
    sum(if(expected IS NULL, n, 0))::BIGINT AS n_unseen
FROM (FROM shares WHERE season IS NOT NULL) FULL JOIN trained USING (season, source_column, bin)
GROUP BY ALL
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plotting sample: the first 10,000 feature rows in file order."""
    return nans_to_nulls(explanations.head_rows(load(spark, data_dir, FEATURES)))


HEAD_ROWS_SQL = f"SELECT * {nan_to_null_sql(*MEASUREMENT_COLUMNS, LABEL)} FROM labeled_pitches ORDER BY row_id LIMIT 10000"


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each prediction to the 11 model inputs using exact SHAP values."""
    return explanations.input_attributions(*_load_features_and_model(spark, data_dir))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize SHAP magnitude, range and direction over all pitches for the top 20 features, in rank order."""
    summary_df = explanations.shap_summary(*_load_features_and_model(spark, data_dir))
    return explanations.top_features(summary_df, strength="mean_abs_shap")


def shap_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the inputs' pairwise SHAP interactions and main effects over all pitches."""
    return explanations.interaction_summary(*_load_features_and_model(spark, data_dir))


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top features by gain and by SHAP value, and return both metrics for every feature."""
    return modeling.explain(
        spark,
        data_dir,
        table_path(data_dir, FEATURES),
        scratch_folder(spark, "explanation"),
    )


def beeswarm_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature values and SHAP values of the top 20 features for the plotting sample."""
    return explanations.beeswarm(*_load_features_and_model(spark, data_dir))


def batter_shap_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each qualified batter's difference from the league average to the model inputs."""
    return explanations.batter_effects(*_load_features_and_model(spark, data_dir))
