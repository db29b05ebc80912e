"""Helpers for building small test tables. Tests specify only the relevant values; the rest use defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platewise.schema import PITCHES, Table, to_ddl

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_PITCH = {
    "game_pk": 1,
    "pitch_number": 1,
    "game_date": date(2023, 6, 1),
    "pitch_type": "FF",
    "batter": 1,
    "pitcher": 50,
    "stand": "R",
    "p_throws": "R",
    "release_speed": 90.0,
    "release_spin_rate": 2200.0,
    "release_extension": 6.0,
    "plate_x": 0.1,
    "plate_z": 2.5,
    "balls": 0,
    "strikes": 0,
    "outs_when_up": 0,
    "inning": 1,
    "inning_topbot": "Top",
    "description": "ball",
    "delta_run_exp": 0.0,
    "home_team": "H",
    "away_team": "A",
    "bat_score": 0,
    "post_bat_score": 0,
    "received_at": datetime(2023, 6, 1, 20),
    "is_swing": 0,
    "decision_delta": 0.0,
}


def pitch(row_id: int, **values) -> dict:
    """Build a valid pitch record in its own at-bat, with ``values`` overriding the defaults."""
    return {**_DEFAULT_PITCH, "row_id": row_id, "at_bat_number": row_id, **values}


def revision(
    revision_id: int, at_bat_number: int, day: int, kind: str = "upsert", **values
) -> dict:
    """Build a revision, dated the given day in July, of the record :func:`pitch` creates for an at-bat."""
    return pitch(
        at_bat_number,
        revision_id=revision_id,
        revised_at=datetime(2023, 7, day),
        change_kind=kind,
        **values,
    )


def _stored_columns(table: Table) -> dict[str, str]:
    """Return the column types without ``season``, which jobs add and the source feed does not contain."""
    return {
        name: data_type for name, data_type in table.columns.items() if name != "season"
    }


def to_arrow(rows: Iterable[Mapping], table: Table = PITCHES) -> pa.Table:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in _stored_columns(table).items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping], table: Table = PITCHES
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, table), to_ddl(_stored_columns(table)))


def write(
    output_dir: Path,
    rows: Iterable[Mapping],
    table: Table = PITCHES,
    name: str | None = None,
) -> str:
    """Write rows to a single Parquet file, by default at the table's standard path in a data directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{name or table.name}.parquet"
    pq.write_table(to_arrow(rows, table), path)
    return str(path)


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_as_dict(df: DataFrame, key_column: str, *values: str) -> dict:
    """Collect a DataFrame as a dictionary mapping a unique key column to one or more value columns."""
    rows = df.select(key_column, *values).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(values) == 1 else tuple(row[1:]) for row in rows}
