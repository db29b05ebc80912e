"""The best swing-or-take rule when the rest of the at-bat is played best too."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, when

from platewise.functions.numeric import weighted_mean
from platewise.functions.pitch import count_label, square_foot_zone
from platewise.operators.sequences import with_next_value
from platewise.operators.sizing import collect_bounded, create_small_dataframe
from platewise.plans.decisions import ACTIONS, when_action
from platewise.schema import AT_BAT_KEY, COUNT_COLUMNS
from platewise.workspace import materialize

N_ITERATIONS = 50

# Counts x zones x actions x next counts: about 13,000 if every count is legal.
MAX_TRANSITIONS = 2_000_000
_TOLERANCE = 1e-9


def compute_optimal_count_policy(
    bucketed: DataFrame, sweeps: int = N_ITERATIONS
) -> DataFrame:
    """Value iteration over counts: each action's value and the better action, per count and zone.

    Needs the pitch key, ``plate_x`` and ``plate_z``. One pass reduces the pitches to a table of transitions
    that the rules of the game keep small, and the sweeps run on that table.
    """
    transitions = materialize(_aggregate_transitions(bucketed))
    moves = collect_bounded(
        transitions, MAX_TRANSITIONS, "count transitions"
    ).to_pandas()
    ahead = create_small_dataframe(
        bucketed.sparkSession,
        _run_value_iteration(moves, sweeps - 1).items(),
        {"next_count": "string", "ahead": "double"},
    )

    # The last sweep runs here, where it also yields the value of every action.
    worth = col("runs") + coalesce("ahead", lit(0.0))
    cells = (
        transitions.join(ahead, "next_count", "left")
        .groupBy(*COUNT_COLUMNS, "zone_x", "zone_z")
        .agg(
            F.sum("n").alias("n_pitches"),
            *(
                weighted_mean(when_action(action, worth), "n").alias(f"{action}_value")
                for action in ACTIONS
            ),
        )
    )
    same_count = Window.partitionBy(*COUNT_COLUMNS)
    best_total = F.sum(col("n_pitches") * greatest("swing_value", "take_value")).over(
        same_count
    )
    swing_wins = col("take_value").isNull() | (
        col("swing_value") - col("take_value") > _TOLERANCE
    )
    return cells.withColumns(
        {
            "count_value": best_total / F.sum("n_pitches").over(same_count),
            "best_action": when(swing_wins, "swing").otherwise("take"),
        }
    )


def _aggregate_transitions(bucketed: DataFrame) -> DataFrame:
    """How often, ``n``, and at what mean ``runs`` an action in a count and zone led to each next count."""
    pitches = bucketed.withColumns({**square_foot_zone(), "this_count": count_label()})
    return (
        with_next_value(
            pitches, AT_BAT_KEY, ["pitch_number"], "this_count", "next_count"
        )
        .where(col("delta_run_exp").isNotNull())
        .groupBy(
            *COUNT_COLUMNS, "this_count", "zone_x", "zone_z", "is_swing", "next_count"
        )
        .agg(count("*").alias("n"), avg("delta_run_exp").alias("runs"))
    )


def _run_value_iteration(moves: pd.DataFrame, sweeps: int) -> pd.Series:
    """The value of each count after ``sweeps`` sweeps from zero."""
    cell = ["this_count", "zone_x", "zone_z"]
    by_action = [moves[name] for name in (*cell, "is_swing")]
    action_pitches = moves["n"].groupby(by_action).sum()
    cell_pitches = action_pitches.groupby(level=cell).sum()
    cell_shares = cell_pitches / cell_pitches.groupby(level="this_count").transform(
        "sum"
    )

    values = pd.Series(dtype=float)
    for _ in range(sweeps):
        worth = moves["n"] * (
            moves["runs"] + moves["next_count"].map(values).fillna(0.0)
        )
        best = (
            (worth.groupby(by_action).sum() / action_pitches).groupby(level=cell).max()
        )
        values = (best * cell_shares).groupby(level="this_count").sum()
    return values
