"""Queries for feature preprocessing, model training and model persistence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.numeric import nan_to_null, nans_to_nulls
from platewise.jobs import end_to_end, modeling
from platewise.model import boosting, folds
from platewise.model.encoding import Encoding, Inputs, fit_encoding
from platewise.model.ensemble import TreeModel
from platewise.plans import cleaning, explanations, forecasts, training
from platewise.queries.feed import CLEAN_PITCHES_SQL, PITCH_KEY_FIELDS, nan_to_null_sql
from platewise.queries.standings import predicted_sql
from platewise.schema import (
    CATEGORICAL_INPUTS,
    FEATURES,
    LABEL,
    MEASUREMENT_COLUMNS,
    MODEL_INPUTS,
    MODEL_SLOTS,
    NUMERIC_INPUTS,
    PITCH_KEY,
    PITCHES,
    PLAYERS,
    RUN_EXPECTANCY,
)
from platewise.sources.tables import load, table_path
from platewise.workspace import scratch_folder

_TRAINING_ROWS_SQL = (
    f"(SELECT * {nan_to_null_sql(*MEASUREMENT_COLUMNS, LABEL)} FROM labeled_pitches)"
)
_CATEGORY_LEVELS_SQL = f"(FROM labeled_pitches UNPIVOT (category FOR source_column IN ({', '.join(CATEGORICAL_INPUTS)})))"


def project_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training columns from the feature table: group key, inputs and label."""
    return nans_to_nulls(training.model_columns(load(spark, data_dir, FEATURES)))


PROJECT_MODEL_INPUTS_SQL = f"SELECT row_id, batter, {', '.join(MODEL_INPUTS)}, decision_delta FROM {_TRAINING_ROWS_SQL}"


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric inputs to z-scores using the feature table's own statistics."""
    features_df = load(spark, data_dir, FEATURES)
    inputs = Inputs(numeric=NUMERIC_INPUTS)
    return features_df.select(
        "row_id", *fit_encoding(features_df, inputs).encoding.compact_columns(inputs)
    )


_Z_SCORE_EXPRS = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS z_{name}"
    for name in NUMERIC_INPUTS
)
STANDARDIZE_SQL = f"SELECT row_id, {_Z_SCORE_EXPRS} FROM {_TRAINING_ROWS_SQL}"


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical input as its one-hot index among the table's sorted categories."""
    features_df = load(spark, data_dir, FEATURES)
    inputs = Inputs(categorical=CATEGORICAL_INPUTS)
    return features_df.select(
        "row_id", *fit_encoding(features_df, inputs).encoding.compact_columns(inputs)
    )


ONE_HOT_SQL = """
SELECT row_id, dense_rank() OVER (ORDER BY pitch_type) - 1 AS pitch_type_slot,
    dense_rank() OVER (ORDER BY stand) - 1 + count(DISTINCT pitch_type) OVER () AS stand_slot,
    dense_rank() OVER (ORDER BY p_throws) - 1 + count(DISTINCT pitch_type) OVER () + count(DISTINCT stand) OVER ()
    AS p_throws_slot
FROM labeled_pitches
"""


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and categorical encoding on the feature table and return one row per encoded feature."""
    return fit_encoding(load(spark, data_dir, FEATURES)).describe(spark)


_SCALING_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_column, 'num__{name}' AS feature, count({name}) AS n_values,
    coalesce(avg({name}), 0) AS center, coalesce(nullif(stddev_pop({name}), 0), 1) AS spread FROM {_TRAINING_ROWS_SQL}"""
    for name in NUMERIC_INPUTS
)
FIT_PREPROCESSING_SQL = f"""
SELECT row_number() OVER (ORDER BY list_position({list(MODEL_INPUTS)}, source_column), feature) - 1 AS slot,
    feature, n_values, center, spread
FROM ({_SCALING_STATS_SQL} UNION ALL
      SELECT source_column, 'cat__' || source_column || '_' || category, count(*), 0, 1
      FROM {_CATEGORY_LEVELS_SQL} GROUP BY source_column, category)
"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and name of each encoded feature derived from the feature table."""
    return fit_preprocessing(spark, data_dir).select("slot", "feature")


FEATURE_NAMES_SQL = f"SELECT slot, feature FROM ({FIT_PREPROCESSING_SQL})"


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved model's encoding to every feature row."""
    encoding = Encoding.from_frame(load(spark, data_dir, MODEL_SLOTS))
    label = nan_to_null(LABEL).alias("label")
    return load(spark, data_dir, FEATURES).select(
        "row_id", "batter", label, *encoding.compact_columns()
    )


_STORED_Z_SCORE_EXPRS = ", ".join(
    f"(SELECT ({name} - center) / spread FROM model_slots WHERE source_column = '{name}') AS z_{name}"
    for name in NUMERIC_INPUTS
)
_STORED_SLOT_EXPRS = ", ".join(
    f"(SELECT slot FROM model_slots WHERE source_column = '{name}' AND category = {name}) AS {name}_slot"
    for name in CATEGORICAL_INPUTS
)
DESIGN_MATRIX_SQL = f"""
SELECT row_id, batter, decision_delta AS label, {_STORED_Z_SCORE_EXPRS}, {_STORED_SLOT_EXPRS} FROM {_TRAINING_ROWS_SQL}
"""


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign batters with labeled rows to five balanced folds."""
    return folds.assign_folds(boosting.labeled(load(spark, data_dir, FEATURES)))


def cross_validate_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full model's MAE on each batter fold, without fitting or saving a final model."""
    return training.cross_validate(
        training.folded_examples(load(spark, data_dir, FEATURES))
    )


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, fit and save the full model, and return its error on each fold."""
    return modeling.train(
        spark, table_path(data_dir, FEATURES), scratch_folder(spark, "model")
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model, write its trees to a flat node table and return the table."""
    return modeling.fit(
        spark, table_path(data_dir, FEATURES), scratch_folder(spark, "model")
    ).read(spark)


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean gain and row coverage of each feature the saved model splits on."""
    model = TreeModel.load(spark, data_dir)
    coverage_df = explanations.feature_coverage(load(spark, data_dir, FEATURES), model)
    return explanations.gain_importance(spark, model).join(coverage_df, "slot")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features, ordered by :func:`gain_importance`."""
    return explanations.top_features(gain_importance(spark, data_dir))


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth, learning rate and tree count on held-out batters, save the best model and return the trials."""
    return modeling.tune(
        spark, table_path(data_dir, FEATURES), scratch_folder(spark, "model")
    )


def train_with_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for held-out batters' pitches with and without the swing indicator as a feature."""
    return training.compare_with_action(load(spark, data_dir, FEATURES))


def nightly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on the current feed, evaluate it against the saved model and return both scores."""
    paths = table_path(data_dir, PITCHES), table_path(data_dir, RUN_EXPECTANCY)
    return modeling.retrain(
        spark, *paths, scratch_folder(spark, "registry"), initial_model_dir=data_dir
    )


def raw_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the raw feed and return the new model's leaderboard."""
    paths = (
        table_path(data_dir, table) for table in (PITCHES, RUN_EXPECTANCY, PLAYERS)
    )
    return end_to_end.raw_to_leaderboard(spark, *paths, scratch_folder(spark, "run"))


def infer_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pitch type from measurements for pitches with no type and those in the latest season."""
    return forecasts.infer_pitch_types(load(spark, data_dir, PITCHES))


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reload a copy of the saved model, then use it to score the freshly cleaned feed."""
    model = TreeModel.load(
        spark,
        TreeModel.load(spark, data_dir).save(spark, scratch_folder(spark, "model")),
    )
    scored_df = model.predict(
        cleaning.drop_missing_pitch_type(
            cleaning.clean_pitches(load(spark, data_dir, PITCHES))
        )
    )
    has_unseen_category = model.encoding.has_unseen_category().alias("unseen_category")
    return scored_df.select(
        *PITCH_KEY, "row_id", "batter", "prediction", has_unseen_category
    )


MODEL_ROUND_TRIP_SQL = f"""
SELECT {PITCH_KEY_FIELDS}, row_id, batter, prediction, (pitch_type_slot + stand_slot + p_throws_slot) IS NULL AS unseen_category
FROM {predicted_sql(f"SELECT *, {_STORED_SLOT_EXPRS} FROM ({CLEAN_PITCHES_SQL}) WHERE pitch_type IS NOT NULL")}
"""
