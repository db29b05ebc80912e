"""Models trained on earlier seasons and applied to the latest one."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from platewise.functions.numeric import per_100, weighted_mean
from platewise.functions.pitch import decision_regret, season
from platewise.model.boosting import BoostingSettings, fit_boosted_trees
from platewise.model.encoding import FittedEncoding, Inputs, fit_encoding
from platewise.operators.concurrency import run_concurrently
from platewise.operators.joins import Lookup
from platewise.plans.cleaning import filter_bounds, deduplicate_pitches
from platewise.plans.decisions import ACTIONS, ActionValues, get_bucketed_pitches
from platewise.plans.seasons import get_latest_season
from platewise.schema import COUNT_COLUMNS, LABEL, MEASUREMENT_COLUMNS, PITCH_KEY
from platewise.workspace import materialize

VALUE_INPUTS = Inputs(
    numeric=("plate_x", "plate_z", *COUNT_COLUMNS), categorical=("pitch_type",)
)

# Per-pitch run values are mostly noise, so use a small ensemble of shallow trees with large leaves.
VALUE_SETTINGS = BoostingSettings(
    n_trees=30, learning_rate=0.2, max_depth=4, max_bins=64, min_leaf_rows=300
)
SWING_SETTINGS = BoostingSettings(
    n_trees=75, learning_rate=0.1, max_depth=5, max_bins=64, min_leaf_rows=100
)
_MIN_PROBABILITY = 0.01
# With few batters, a variance estimate can be zero or negative. Treat at least this fraction of the variance as signal.
_MIN_SIGNAL = 0.1

# MLlib forests cannot handle missing values, so impute the mean, which is 0 after standardization.
_MISSING_FILL_VALUE = 0.0
# Approximate scheduling overhead of one random forest task, expressed as a number of rows.
_TASK_OVERHEAD_ROWS = 25_000
_MAX_ROWS_PER_TASK = 2_000_000


def predict_action_values(
    bucketed: DataFrame, settings: BoostingSettings = VALUE_SETTINGS
) -> DataFrame:
    """Rate the latest season's pitches with one model per action, so no pitch needs a league-wide fallback.

    Requires ``row_id``, the pitch key, ``game_date``, ``batter``, ``plate_x`` and ``plate_z``.
    """
    pitches = materialize(bucketed)
    is_latest = season() == lit(get_latest_season(pitches))
    history = pitches.filter(~is_latest)
    fit_tasks = [
        partial(
            fit_boosted_trees,
            history.filter(col("is_swing") == flag),
            settings,
            VALUE_INPUTS,
            "delta_run_exp",
        )
        for flag in ACTIONS.values()
    ]
    models = run_concurrently(bucketed.sparkSession, fit_tasks)
    value_columns = (
        model.prediction().alias(f"ev_{action}")
        for action, model in zip(ACTIONS, models, strict=True)
    )
    predicted = pitches.filter(is_latest).select(
        *PITCH_KEY, "batter", "is_swing", "delta_run_exp", *value_columns
    )
    return predicted.withColumn(LABEL, decision_regret())


def predict_swing_probabilities(
    raw: DataFrame, settings: BoostingSettings = SWING_SETTINGS
) -> DataFrame:
    """Predict league-average and batter-specific swing probabilities for each pitch of the latest season.

    Boosted trees trained on earlier seasons give the league probability. A per-batter log-odds offset is estimated
    from actual minus expected swings and shrunk according to the between-batter variance. New batters get no offset.
    """
    columns = [
        "row_id",
        *PITCH_KEY,
        "game_date",
        "batter",
        "stand",
        "p_throws",
        "outs_when_up",
        *MEASUREMENT_COLUMNS,
    ]
    pitches = materialize(get_bucketed_pitches(raw, columns))
    is_latest = season() == lit(get_latest_season(pitches))
    model = fit_boosted_trees(pitches.filter(~is_latest), settings, label="is_swing")
    clipped = least(
        greatest(model.prediction(), lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    scored = pitches.withColumn("league_chance", clipped)
    prob = col("league_chance")

    residual = col("surplus")
    information = col("information")
    batter_stats = materialize(
        scored.filter(~is_latest)
        .groupBy("batter")
        .agg(
            F.sum(col("is_swing") - prob).alias("surplus"),
            F.sum(prob * (1 - prob)).alias("information"),
        )
    )
    batter_var = max(
        batter_stats.agg(
            F.sum(residual**2 / information - 1) / F.sum(information)
        ).first()[0],
        0.0,
    )
    offsets = Lookup.stored(
        batter_stats.select(
            "batter",
            (residual * batter_var / (information * batter_var + 1)).alias("shift"),
        )
    )
    odds = prob / (1 - prob) * exp(zeroifnull("shift"))
    return offsets.attach(scored.filter(is_latest), "batter", "left").select(
        *PITCH_KEY,
        "batter",
        "is_swing",
        "league_chance",
        (odds / (1 + odds)).alias("batter_chance"),
    )


def forecast_advantages(raw: DataFrame) -> DataFrame:
    """Forecast each batter's advantage from earlier seasons only, alongside the latest season's actual value.

    A season's advantage is modeled as persistent skill plus a batter-season effect plus per-pitch noise. The forecast
    is the expected skill: a precision-weighted mean of past seasons, shrunk towards the league mean.
    """
    pitches = materialize(
        get_bucketed_pitches(raw, ["batter", "game_date"]).withColumn(
            "season", season()
        )
    )
    is_past = col("season") < lit(get_latest_season(pitches))
    rated = (
        ActionValues.estimate(pitches.filter(is_past))
        .rate(pitches)
        .dropna(subset=LABEL)
    )
    seasons = materialize(
        rated.groupBy("batter", "season").agg(
            count("*").alias("n"),
            avg(per_100(LABEL)).alias("mean"),
            var_samp(per_100(LABEL)).alias("variance"),
        )
    )
    league = Lookup.computed(
        seasons.groupBy("season").agg(weighted_mean("mean", "n").alias("league"))
    )
    seasons = league.attach(seasons, "season").withColumn(
        "advantage", col("mean") - col("league")
    )

    skill_var, season_var, noise_var = _estimate_variance_components(
        seasons.filter(is_past)
    )
    advantage, n = col("advantage"), col("n")
    weight = when(is_past, try_divide(lit(skill_var), season_var + noise_var / n))
    by_batter = seasons.groupBy("batter").agg(
        F.sum(when(is_past, n)).alias("n_past"),
        weighted_mean(when(is_past, advantage), n).alias("past_per100"),
        zeroifnull(F.sum(weight * advantage) / (1 + F.sum(weight))).alias(
            "forecast_per100"
        ),
        F.sum(when(is_past, 0).otherwise(n)).alias("n_actual"),
        weighted_mean(when(~is_past, advantage), n).alias("actual_per100"),
    )
    return by_batter.dropna(subset="n_past")


def _estimate_variance_components(seasons: DataFrame) -> tuple[float, float, float]:
    """Estimate the skill, batter-season and per-pitch noise variances by the method of moments."""
    advantage, n = col("advantage"), col("n")
    moments = (weighted_mean("variance", n - 1), weighted_mean(advantage**2, n), avg(n))
    noise_var, total_var, mean_n = seasons.agg(*moments).first()
    if noise_var is None:
        return 0.0, 0.0, 0.0
    # Skill variance is the covariance between different seasons of the same batter. Sum over all such season pairs.
    pairs = seasons.groupBy("batter").agg(
        (F.sum(sqrt(n) * advantage) ** 2 - F.sum(n * advantage**2)).alias("products"),
        when(count("*") > 1, F.sum(sqrt(n)) ** 2 - F.sum(n)).alias("weights"),
    )
    covariance = pairs.agg(try_divide(F.sum("products"), F.sum("weights"))).first()[0]
    signal_var = max(total_var - noise_var / mean_n, _MIN_SIGNAL * total_var)
    skill_var = (
        signal_var
        if covariance is None
        else min(max(covariance, _MIN_SIGNAL * signal_var), signal_var)
    )
    return skill_var, signal_var - skill_var, noise_var


def _build_training_set(
    df: DataFrame, fitted: FittedEncoding, label: Column
) -> DataFrame:
    """Checkpoint ``features`` and ``label`` with deterministic partitioning and row order.

    MLlib samples rows by partition and position, so this makes the forest reproducible on any cluster.
    """
    if fitted.n_rows == 0:
        raise ValueError("There are no labeled rows to train on")
    n_partitions = math.ceil(
        max(
            math.sqrt(fitted.n_rows / _TASK_OVERHEAD_ROWS),
            fitted.n_rows / _MAX_ROWS_PER_TASK,
        )
    )
    partitioned = df.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")
    return materialize(
        partitioned.select(
            fitted.encoding.vector(_MISSING_FILL_VALUE).alias("features"), label
        )
    )


def infer_pitch_types(
    raw: DataFrame, n_trees: int = 24, max_depth: int = 9, seed: int = 42
) -> DataFrame:
    """Return ``predicted_type`` and ``confidence`` for pitches with no type and for the entire latest season.

    Trains a random forest on the five measurements, using labeled pitches from earlier seasons.
    """
    pitches = materialize(
        deduplicate_pitches(filter_bounds(raw)).select(
            "row_id", *PITCH_KEY, "game_date", "pitch_type", *MEASUREMENT_COLUMNS
        )
    )
    is_training = col("pitch_type").isNotNull() & (
        season() < lit(get_latest_season(pitches))
    )
    training_rows = pitches.filter(is_training)
    fitted_features = fit_encoding(training_rows, Inputs(numeric=MEASUREMENT_COLUMNS))
    label_encoding = fit_encoding(
        training_rows, Inputs(categorical=("pitch_type",))
    ).encoding
    # Declare at least three classes: a binary MLlib model keeps a reference to the session and cannot be serialized.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(label_encoding.slots), 3)}
    }
    label = (
        label_encoding.compact("pitch_type")
        .cast("double")
        .alias("label", metadata=label_metadata)
    )

    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.8",
        seed=seed,
    ).fit(_build_training_set(training_rows, fitted_features, label))
    inference_rows = pitches.filter(~is_training).withColumn(
        "features", fitted_features.encoding.vector(_MISSING_FILL_VALUE)
    )
    return forest.transform(inference_rows).select(
        *PITCH_KEY,
        "pitch_type",
        get(
            lit([slot.category for slot in label_encoding.slots]),
            col("prediction").cast("int"),
        ).alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
