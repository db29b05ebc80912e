"""Schemas and key columns of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
AT_BAT_KEY = ("game_pk", "at_bat_number")
HALF_INNING_KEY = ("game_pk", "inning", "inning_topbot")
COUNT_COLUMNS = ("balls", "strikes")
BUCKET_COLUMNS = ("g_x", "g_z", "pitch_type", *COUNT_COLUMNS)
CHRONOLOGICAL_ORDER = ("game_date", *PITCH_KEY)

MEASUREMENT_COLUMNS = (
    "release_speed",
    "release_spin_rate",
    "release_extension",
    "plate_x",
    "plate_z",
)
NUMERIC_INPUTS = (*MEASUREMENT_COLUMNS, *COUNT_COLUMNS, "outs_when_up")
CATEGORICAL_INPUTS = ("pitch_type", "stand", "p_throws")
MODEL_INPUTS = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)
LABEL = "decision_delta"

# Context for the swing decision: pitch characteristics, players and game state.
SITUATION_COLUMNS = {
    "pitch_type": "string",
    "batter": "bigint",
    "pitcher": "bigint",
    "stand": "string",
    "p_throws": "string",
    "release_speed": "double",
    "release_spin_rate": "double",
    "release_extension": "double",
    "plate_x": "double",
    "plate_z": "double",
    "balls": "int",
    "strikes": "int",
    "outs_when_up": "int",
    "on_1b": "bigint",
    "on_2b": "bigint",
    "on_3b": "bigint",
    "inning": "int",
    "inning_topbot": "string",
}

# Columns common to all pitch records, whether from the feed, an export or a revision.
PITCH_COLUMNS = {
    "game_pk": "bigint",
    "at_bat_number": "int",
    "pitch_number": "int",
    "game_date": "date",
    **SITUATION_COLUMNS,
    "description": "string",
    "delta_run_exp": "double",
}

# Columns present only in the full feed: teams, score and play outcome.
PLAY_COLUMNS = {
    "home_team": "string",
    "away_team": "string",
    "bat_score": "int",
    "post_bat_score": "int",
    "launch_speed": "double",
    "play_result": "string",
    "play_text": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """Declared schema of a table.

    Files may omit the ``optional`` columns and may contain undeclared ones. If ``row_id`` is declared but
    absent, readers derive it from file order. ``prose`` columns hold free text: in CSV their values may span
    multiple lines, and strings such as ``NA`` are not treated as null markers.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    prose: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def requiring(self, names: Iterable[str]) -> Table:
        """Return a copy of this schema with the given optional columns marked as required."""
        required_names = set(names)
        return replace(
            self,
            optional=tuple(
                name for name in self.optional if name not in required_names
            ),
        )


PITCHES = Table(
    "pitches",
    {
        "row_id": "bigint",
        "season": "int",
        **PITCH_COLUMNS,
        **PLAY_COLUMNS,
        "received_at": "timestamp_ntz",
    },
    optional=(
        "row_id",
        "season",
        "game_date",
        "delta_run_exp",
        *PLAY_COLUMNS,
        "received_at",
    ),
    prose=("play_text",),
)
REVISIONS = Table(
    "pitch_revisions",
    {
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "change_kind": "string",
        **PITCH_COLUMNS,
    },
)
FEED_LINES = Table(
    "feed_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
FEATURES = Table(
    "labeled_pitches",
    {"row_id": "bigint", **SITUATION_COLUMNS, "is_swing": "int", LABEL: "double"},
    optional=(
        "row_id",
        "pitcher",
        "on_1b",
        "on_2b",
        "on_3b",
        "inning",
        "inning_topbot",
        "is_swing",
        LABEL,
    ),
)
PLAYERS = Table(
    "players", {"key_mlbam": "bigint", "name_first": "string", "name_last": "string"}
)
NAME_REQUESTS = Table(
    "name_requests", {"request_id": "bigint", "requested_name": "string"}
)
RUN_EXPECTANCY = Table(
    "run_expectancy", {"base_state": "string", "outs": "int", "run_exp": "double"}
)
MODEL_SLOTS = Table(
    "model_slots",
    {
        "slot": "bigint",
        "kind": "string",
        "source_column": "string",
        "category": "string",
        "center": "double",
        "spread": "double",
    },
)
MODEL_NODES = Table(
    "model_nodes",
    {
        "tree": "bigint",
        "node": "bigint",
        "slot": "bigint",
        "threshold": "double",
        "left_node": "bigint",
        "right_node": "bigint",
        "missing_left": "boolean",
        "leaf_value": "double",
        "cover": "double",
        "gain": "double",
    },
)
