"""Queries for scores, rankings and count profiles, using the model stored in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.functions import numeric
from platewise.jobs import reporting
from platewise.model.ensemble import TreeModel
from platewise.plans import decisions, profiles, rankings
from platewise.queries.batters import (
    FEATURED_BATTER,
    NAMES_SQL,
    RESOLVE_BATTER_SQL,
    registered_names,
)
from platewise.queries.values import SCORED_SUBQUERY
from platewise.schema import (
    CATEGORICAL_INPUTS,
    FEATURES,
    LABEL,
    NUMERIC_INPUTS,
    PITCHES,
    PLAYERS,
)
from platewise.sources.tables import load, table_path
from platewise.workspace import materialize, scratch_folder

SLOT_VALUE_EXPR = " ".join(
    [
        "CASE source_column",
        *(
            f"WHEN '{name}' THEN if(isnan({name}::DOUBLE), NULL, ({name} - center) / spread)"
            for name in NUMERIC_INPUTS
        ),
        *(
            f"WHEN '{name}' THEN ({name} IS NOT DISTINCT FROM category)::DOUBLE"
            for name in CATEGORICAL_INPUTS
        ),
        "END",
    ]
)


def predicted_sql(features_sql: str) -> str:
    """Build SQL that adds a ``prediction`` to each input row by traversing every tree of the stored model."""
    return f"""(
    WITH RECURSIVE given AS MATERIALIZED (SELECT *, row_number() OVER () AS walker FROM ({features_sql})),
    encoded AS MATERIALIZED (
        SELECT walker, slot, {SLOT_VALUE_EXPR} AS slot_value
        FROM (SELECT *, unnest((SELECT list(model_slots) FROM model_slots), recursive := true) FROM given)),
    walk(walker, tree, node) AS (
        SELECT walker, unnest((SELECT list(DISTINCT tree) FROM model_nodes)), 0::BIGINT FROM given
        UNION ALL
        SELECT walker, tree, if(coalesce(slot_value <= threshold, missing_left), left_node, right_node)
        FROM walk JOIN model_nodes USING (tree, node) JOIN encoded USING (walker, slot)),
    reached AS (
        SELECT walker, sum(leaf_value ORDER BY tree) AS prediction
        FROM walk JOIN model_nodes USING (tree, node) WHERE slot = -1 GROUP BY walker)
    SELECT * EXCLUDE (walker) FROM given JOIN reached USING (walker))"""


def _scored_sql(source_sql: str, value_column: str) -> str:
    return f"""(
    SELECT *, 100 * {value_column} AS per100, round_even(100 * (per100 - avg(per100) OVER ()), 0) / 100 AS score
    FROM {source_sql})"""


def _advantages_sql(scored_sql: str) -> str:
    return f"""(
    SELECT *, batter_name IS NOT NULL AND n_pitches >= 1000 AS ranked,
        if(ranked, row_number() OVER (PARTITION BY ranked ORDER BY round(decision_adv_per100, 9) DESC, batter), NULL)
        AS place
    FROM (SELECT batter, batter_name, count(*) AS n_pitches, avg(score) AS decision_adv_per100
          FROM {scored_sql} LEFT JOIN {NAMES_SQL} USING (batter) GROUP BY ALL))"""


PREDICTED_SQL = predicted_sql("FROM labeled_pitches")
_SCORED_SQL = _scored_sql(PREDICTED_SQL, "prediction")
_RANKED_SQL = f"(SELECT *, count(*) OVER () AS n_ranked FROM {_advantages_sql(_SCORED_SQL)} WHERE ranked)"
_COUNT_LABEL_EXPRS = """balls, strikes, balls || '-' || strikes AS count_label,
    coalesce(list_position(['0-0', '1-0', '0-1', '1-1', '2-1', '1-2', '3-1', '2-2', '3-2'], count_label) - 1, 9)
    AS count_slot"""


def _predict_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return TreeModel.load(spark, data_dir).predict(load(spark, data_dir, FEATURES))


def _compute_centered_scores(
    spark: SparkSession, data_dir: str, *keep_columns: str
) -> DataFrame:
    return rankings.center_on_league(
        materialize(
            _predict_pitches(spark, data_dir).select(*keep_columns, "prediction")
        )
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's prediction for each feature row."""
    return _predict_pitches(spark, data_dir).select("row_id", "prediction")


PREDICT_SQL = f"SELECT row_id, prediction FROM {PREDICTED_SQL}"


def per_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each prediction to runs per 100 pitches."""
    return _predict_pitches(spark, data_dir).select(
        "row_id", numeric.per_100("prediction").alias("per100")
    )


PER_100_SQL = f"SELECT row_id, 100 * prediction AS per100 FROM {PREDICTED_SQL}"


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each label to two decimal places using half-even rounding."""
    rounded = numeric.round_half_even(numeric.nan_to_null(LABEL))
    return load(spark, data_dir, FEATURES).select("row_id", rounded.alias("rounded"))


ROUND_HALF_EVEN_SQL = """
SELECT row_id, round_even(100 * if(isnan(decision_delta), NULL, decision_delta), 0) / 100 AS rounded
FROM labeled_pitches
"""


def center_on_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's score: its prediction per 100 pitches minus the league mean."""
    return _compute_centered_scores(spark, data_dir, "row_id").select("row_id", "score")


CENTER_ON_LEAGUE_SQL = f"SELECT row_id, score FROM {_SCORED_SQL}"


def score_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch with its batter, prediction and league-centered score."""
    return _compute_centered_scores(spark, data_dir, "row_id", "batter")


SCORE_PITCHES_SQL = (
    f"SELECT row_id, batter, prediction, per100, score FROM {_SCORED_SQL}"
)


def batter_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score of each batter with a registered name and enough pitches to qualify."""
    batters = rankings.compute_batter_advantages(
        _compute_centered_scores(spark, data_dir, "batter"),
        registered_names(spark, data_dir),
    )
    return batters.filter(rankings.is_rank_eligible())


BATTER_ADVANTAGE_SQL = (
    f"SELECT batter, batter_name, n_pitches, decision_adv_per100 FROM {_RANKED_SQL}"
)


def sort_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the qualified batters by descending decision advantage."""
    return batter_advantage(spark, data_dir).orderBy(*rankings.ranking_order())


SORT_BATTERS_SQL = f"{BATTER_ADVANTAGE_SQL} ORDER BY place"


def top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten batters, best first."""
    return rankings.top_batters(batter_advantage(spark, data_dir))


TOP_BATTERS_SQL = f"{BATTER_ADVANTAGE_SQL} WHERE place <= 10 ORDER BY place"


def bottom_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten batters, worst last."""
    return rankings.bottom_batters(batter_advantage(spark, data_dir))


BOTTOM_BATTERS_SQL = (
    f"{BATTER_ADVANTAGE_SQL} WHERE place > n_ranked - 10 ORDER BY place"
)


def batter_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all qualified batters with their rank and percentile, best first."""
    return rankings.build_league_rankings(batter_advantage(spark, data_dir))


BATTER_RANKING_SQL = f"""
SELECT batter, batter_name, n_pitches, decision_adv_per100, place, 100 * (n_ranked - place) / n_ranked AS percentile
FROM {_RANKED_SQL} ORDER BY place
"""


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top-ten and bottom-ten leaderboards."""
    features_path = table_path(data_dir, FEATURES)
    players_path = table_path(data_dir, PLAYERS)
    return reporting.publish_leaderboard(
        spark, features_path, data_dir, scratch_folder(spark, "boards"), players_path
    ).boards


LEADERBOARD_SQL = f"""
SELECT board, place, batter, batter_name, decision_adv_per100
FROM (SELECT *, unnest(['top', 'bottom']) AS board FROM {_RANKED_SQL})
WHERE if(board = 'top', place <= 10, place > n_ranked - 10)
"""


def observed_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank batters by observed decision regret, without using the model."""
    scored = rankings.center_on_league(
        decisions.get_rated_pitches(load(spark, data_dir, PITCHES), ["batter"]), LABEL
    )
    return rankings.with_ranks(
        rankings.compute_batter_advantages(scored, registered_names(spark, data_dir))
    )


def observed_ranking_sql(regret_sql: str) -> str:
    """Build SQL that ranks batters from a subquery of per-pitch regret."""
    scored_sql = _scored_sql(
        f"{regret_sql} WHERE decision_delta IS NOT NULL", "decision_delta"
    )
    return f"SELECT * EXCLUDE (ranked) FROM {_advantages_sql(scored_sql)}"


OBSERVED_RANKING_SQL = observed_ranking_sql(SCORED_SUBQUERY)


def action_aware_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with the swing flag as a feature, publish its leaderboards and return all ranked batters."""
    features_path = table_path(data_dir, FEATURES)
    players_path = table_path(data_dir, PLAYERS)
    return reporting.publish_action_leaderboard(
        spark, features_path, scratch_folder(spark, "boards"), players_path
    )


def count_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's ball-strike count, with its label and its position on the profile axis."""
    return load(spark, data_dir, FEATURES).select(
        "row_id", *profiles.count_label_columns()
    )


COUNT_LABEL_SQL = f"SELECT row_id, {_COUNT_LABEL_EXPRS} FROM labeled_pitches"


def league_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league's predicted value per 100 pitches by ball-strike count."""
    return profiles.aggregate_league_by_count(_predict_pitches(spark, data_dir))


LEAGUE_BY_COUNT_SQL = f"""
SELECT {_COUNT_LABEL_EXPRS}, count(*) AS n_pitches, count(DISTINCT batter) AS n_batters, avg(100 * prediction) AS league
FROM {PREDICTED_SQL} GROUP BY balls, strikes
"""


def compare_to_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter with the league mean in every count they faced."""
    return profiles.compare_to_league(_predict_pitches(spark, data_dir))


COMPARE_TO_LEAGUE_SQL = f"""
SELECT batter, balls, strikes, count(*) AS n_pitches, avg(100 * prediction) AS player, any_value(everyone) AS league,
    round_even(100 * (player - league), 0) / 100 AS diff
FROM (SELECT *, avg(100 * prediction) OVER (PARTITION BY balls, strikes) AS everyone FROM {PREDICTED_SQL})
GROUP BY batter, balls, strikes
"""


def player_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's predicted value per 100 pitches in every count they faced."""
    return profiles.aggregate_batters_by_count(_predict_pitches(spark, data_dir))


PLAYER_BY_COUNT_SQL = f"SELECT * EXCLUDE (league, diff) FROM ({COMPARE_TO_LEAGUE_SQL})"


def all_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count profiles of all batters, with their names."""
    return profiles.build_all_profiles(
        _predict_pitches(spark, data_dir), registered_names(spark, data_dir)
    )


ALL_PLAYER_PROFILES_SQL = f"""
SELECT batter, batter_name, balls, strikes, n_pitches, player, league, diff
FROM ({COMPARE_TO_LEAGUE_SQL}) LEFT JOIN {NAMES_SQL} USING (batter)
"""


def player_profile(
    spark: SparkSession, data_dir: str, name: str = FEATURED_BATTER
) -> DataFrame:
    """Save and return the count profile of the batter with the given name."""
    features_path = table_path(data_dir, FEATURES)
    players_path = table_path(data_dir, PLAYERS)
    return reporting.publish_profile(
        spark,
        name,
        features_path,
        data_dir,
        scratch_folder(spark, "profile"),
        players_path,
    )


PLAYER_PROFILE_SQL = f"""
SELECT batter, {_COUNT_LABEL_EXPRS}, player, league, diff
FROM ({COMPARE_TO_LEAGUE_SQL}) JOIN ({RESOLVE_BATTER_SQL}) USING (batter)
"""
