"""Match each of a batter's bad decisions to similar pitches where the opposite action was chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platewise.model.encoding import Inputs, fit_encoding
from platewise.operators.joins import Lookup
from platewise.operators.neighbours import nearest_neighbours
from platewise.plans.decisions import is_mistake, pitch_regret
from platewise.schema import COUNT_COLUMNS

N_MATCHES = 5
SIMILARITY_INPUTS = Inputs(
    numeric=("release_speed", "release_spin_rate", "plate_x", "plate_z")
)
_MATCH_KEY = ("pitch_type", "stand", "p_throws", *COUNT_COLUMNS)


def find_comparable_pitches(raw: DataFrame, n_matches: int = N_MATCHES) -> DataFrame:
    """For each mistake, find the nearest pitches with the same type, handedness and count but the opposite action.

    Similarity is measured as Euclidean distance over standardized speed, spin and location.
    """
    rated = pitch_regret(
        raw, ["row_id", "batter", "stand", "p_throws", *SIMILARITY_INPUTS.numeric]
    )
    standardized = fit_encoding(rated, SIMILARITY_INPUTS).encoding.compact_columns(
        SIMILARITY_INPUTS
    )
    pitches = rated.select("*", col("row_id").alias("id"), *standardized)
    mistakes = pitches.filter(is_mistake())
    queries = mistakes.withColumn("is_swing", 1 - col("is_swing"))
    coordinate_cols = [f"z_{name}" for name in SIMILARITY_INPUTS.numeric]
    matches = nearest_neighbours(
        queries, pitches, [*_MATCH_KEY, "is_swing"], coordinate_cols, n_matches
    )

    outcomes = Lookup.stored(
        pitches.select(col("id").alias("match_id"), "delta_run_exp")
    )
    enriched = outcomes.attach(
        matches.join(mistakes.select("id", "batter"), "id"), "match_id"
    )
    return enriched.select(
        col("id").alias("row_id"),
        "batter",
        "place",
        col("match_id").alias("match_row_id"),
        "distance",
        col("delta_run_exp").alias("match_run_value"),
    )
