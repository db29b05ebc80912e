"""Per-pitch column expressions for validity, action, location, count and base-out state."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    when,
    year,
)

from platewise.functions.numeric import as_column

Bounds = Mapping[str, tuple[float, float]]

# Inclusive bounds for plausible tracking measurements. Units, in order: mph, rpm, feet, feet.
VALID_BOUNDS: Bounds = {
    "release_speed": (60.0, 110.0),
    "release_spin_rate": (1500.0, 4000.0),
    "plate_x": (-2.5, 2.5),
    "plate_z": (0.0, 6.5),
}

# Feed descriptions that count as a swing. Everything else, including bunt attempts, is a take.
SWING_DESCRIPTIONS = (
    "swinging_strike",
    "swinging_strike_blocked",
    "foul",
    "foul_tip",
    "hit_into_play",
    "hit_into_play_score",
)
BATTED_BALL_DESCRIPTIONS = ("hit_into_play", "hit_into_play_score")

# Ball-strike counts in profile display order. All other counts share one extra slot at the end.
PROFILE_COUNTS = ("0-0", "1-0", "0-1", "1-1", "2-1", "1-2", "3-1", "2-2", "3-2")

# Grid cell size in feet, and the strike zone's inclusive range of cell indices on each axis.
CELL_SIZE = 0.3
ZONE_CELLS = {"g_x": (-3, 2), "g_z": (5, 11)}

# Highest legal value of each counter before a pitch.
MAX_LEGAL_VALUES = {"balls": 3, "strikes": 2, "outs_when_up": 2}


def within_bounds(bounds: Bounds = VALID_BOUNDS) -> Column:
    """Check that every column in ``bounds`` is within its range. Never null: null and NaN values yield false."""
    checks = (
        col(name).isNotNull() & col(name).between(*limits)
        for name, limits in bounds.items()
    )
    return reduce(and_, checks, lit(True))


def season() -> Column:
    """Return the year of ``game_date``."""
    return year("game_date")


def swing_flag(description: Column | str = "description") -> Column:
    """Return 1 for a swing and 0 for a take. A null description counts as a take."""
    return when(as_column(description).isin(*SWING_DESCRIPTIONS), 1).otherwise(0)


def grid_cell(coordinate: Column | str, size: Column | float = CELL_SIZE) -> Column:
    """Return a coordinate's grid cell index by dividing in double precision and taking the floor."""
    return floor(as_column(coordinate) / size).cast("int")


def square_foot_zone() -> dict[str, Column]:
    """Return ``zone_x`` and ``zone_z``, the location on the one-foot grid used in coaching reports."""
    return {"zone_x": grid_cell("plate_x", 1.0), "zone_z": grid_cell("plate_z", 1.0)}


def cells_outside_zone() -> Column:
    """Return the distance in cells from the strike zone, taking the maximum over both axes; 0 inside the zone."""
    distances = [
        dist
        for axis, (low, high) in ZONE_CELLS.items()
        for dist in (low - col(axis), col(axis) - high)
    ]
    return greatest(lit(0), *distances)


def base_state() -> Column:
    """Encode occupancy of first, second and third base as three digits. A null or 0 runner id is an empty base."""
    return concat(
        *(
            when(col(base) != 0, "1").otherwise("0")
            for base in ("on_1b", "on_2b", "on_3b")
        )
    )


def state_label(bases: Column | str, outs: Column | str) -> Column:
    """Concatenate base occupancy and outs into a label such as ``101_2``."""
    return concat(bases, lit("_"), as_column(outs).cast("string"))


def base_out_state() -> Column:
    """Return the base-out state at the time of the pitch."""
    return state_label(base_state(), "outs_when_up")


def batting_team() -> Column:
    """Return the away team in the top of an inning and the home team otherwise."""
    return when(col("inning_topbot") == "Top", col("away_team")).otherwise(
        col("home_team")
    )


def count_label() -> Column:
    """Format the count as ``balls-strikes``."""
    return concat_ws("-", "balls", "strikes")


def count_slot() -> Column:
    """Return the count's zero-based position on the profile axis."""
    position = array_position(lit(list(PROFILE_COUNTS)), count_label())
    return when(position > 0, position - 1).otherwise(len(PROFILE_COUNTS)).cast("int")


def chosen_value() -> Column:
    """Return the expected value of the action the batter chose."""
    return when(col("is_swing") == 1, col("ev_swing")).otherwise(col("ev_take"))


def decision_regret() -> Column:
    """Return the chosen action's value minus the best action's. Never positive, and null if either value is null."""
    both_non_null = col("ev_swing").isNotNull() & col("ev_take").isNotNull()
    return when(both_non_null, chosen_value() - greatest("ev_swing", "ev_take"))
