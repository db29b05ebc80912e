"""Synthetic test data generators: small, skewed datasets with the data quality issues of real feeds."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, datetime, timedelta
from itertools import count, product
from pathlib import Path
from random import Random

import pandas as pd

from platewise import schema
from platewise.model.encoding import CATEGORICAL, NUMERIC, Encoding, Slot
from platewise.model.ensemble import TreeModel
from platewise.queries.batters import FEATURED_BATTER
from tests.rows import NAN, pitch, write

_SCALING_PARAMS = zip(
    schema.NUMERIC_INPUTS,
    (90, 2200, 6, 0, 2.5, 0, 0, 1),
    (4, 200, 0.5, 0.5, 0.5, 1, 1, 1),
    strict=True,
)
_CATEGORY_LEVELS = [
    ("pitch_type", "FF"),
    ("pitch_type", "KN"),
    ("pitch_type", "SL"),
    *product(("stand", "p_throws"), "LR"),
]
_FEATURES = [
    (NUMERIC, name, "", float(center), float(scale))
    for name, center, scale in _SCALING_PARAMS
]
_FEATURES += [(CATEGORICAL, name, level) for name, level in _CATEGORY_LEVELS]
ENCODING = Encoding(
    tuple(Slot(slot, *feature) for slot, feature in enumerate(_FEATURES))
)


def random_model(
    seed: int, depths: list[int], slots: tuple[int, ...] = (0, 2, 3, 5, 8, 10, 11)
) -> TreeModel:
    """Generate unbalanced trees that reuse feature slots along a path and split on values present in the data."""
    rng, nodes = Random(seed), []

    def build_subtree(tree: int, node_ids: count, depth: int) -> dict:
        node = {
            "tree": tree,
            "node": next(node_ids),
            "slot": -1,
            "threshold": 0.0,
            "left_node": -1,
            "right_node": -1,
        }
        node |= {
            "missing_left": rng.random() < 0.5,
            "leaf_value": 0.0,
            "cover": 0.0,
            "gain": 0.0,
        }
        nodes.append(node)
        if depth == 0 or (node["node"] > 0 and rng.random() < 0.15):
            node |= {
                "leaf_value": rng.uniform(-0.02, 0.01),
                "cover": float(rng.randint(1, 50)),
            }
            return node
        left = build_subtree(tree, node_ids, depth - 1)
        right = build_subtree(tree, node_ids, depth - 1)
        node |= {
            "slot": rng.choice(slots),
            "threshold": rng.choice([-1.0, 0.0, 0.0, 0.5, 0.5, 1.0]),
        }
        node |= {"left_node": left["node"], "right_node": right["node"]}
        node |= {"cover": left["cover"] + right["cover"], "gain": rng.random()}
        return node

    for tree, depth in enumerate(depths):
        build_subtree(tree, count(), depth)
    return TreeModel(ENCODING, pd.DataFrame(nodes))


def _random_situation(rng: Random) -> dict:
    """Generate skewed pitch attributes: one batter and one bucket each get over a third of the pitches."""
    return {
        "batter": rng.choices(range(1, 9), [36, 20, 20, 20, 2, 1, 0.9, 0.1])[0],
        "pitcher": rng.choice([1, 50, 51, 52]),
        "pitch_type": rng.choices(["FF", "SL", "ff", "KN"], [80, 15, 3, 2])[0],
        "stand": rng.choice("LR"),
        "p_throws": rng.choice("LRR"),
        "release_speed": rng.choice(
            [60.0, 110.0, 90.0, rng.uniform(80, 100), rng.uniform(80, 100)]
        ),
        "release_spin_rate": float(rng.randint(1900, 2500)),
        "release_extension": rng.choice(
            [None, NAN, 6.0, *(rng.uniform(5, 7) for _ in range(6))]
        ),
        "plate_x": rng.choices(
            [0.1, -0.4, -2.1, 2.5, rng.uniform(-2.5, 2.5)], [70, 15, 5, 2, 8]
        )[0],
        "plate_z": rng.choices([2.5, 0.0, rng.uniform(0, 6.5)], [90, 5, 5])[0],
        "balls": rng.choices(range(5), [85, 8, 3, 3, 1])[0],
        "strikes": rng.choices(range(4), [80, 5, 14, 1])[0],
        "outs_when_up": rng.choices(range(4), [40, 30, 29, 1])[0],
        **{
            base: rng.choice([None, None, 0, 7]) for base in ("on_1b", "on_2b", "on_3b")
        },
    }


def random_features(seed: int, n: int) -> list[dict]:
    """Generate feature rows whose label depends on the ball-strike count and the swing decision."""
    rng, rows = Random(seed), []
    for row_id in rng.sample(range(10 * n), n):
        row = pitch(row_id, **_random_situation(rng), is_swing=rng.randint(0, 1))
        label = (
            -0.05 * row["strikes"] * (1 - row["is_swing"])
            - 0.01 * row["balls"] * rng.random()
        )
        rows.append(
            row | {"decision_delta": rng.choices([label, None, NAN], [96, 2, 2])[0]}
        )
    return rows


def _random_feed_row(rng: Random, game: int, at_bat: int, pitch_number: int) -> dict:
    # Game 0 has unrealistically large at-bat and pitch numbers, and a few duplicates have conflicting years.
    day = date(2022 + (game + (rng.random() < 0.02)) % 3, 3, 29) + timedelta(
        days=game // 3 * 31
    )
    score = at_bat // 4
    row = pitch(0, **_random_situation(rng)) | {
        "game_pk": game,
        "at_bat_number": at_bat * (700 if game == 0 else 1),
        "pitch_number": pitch_number + (997 if game == 0 else 0),
        "game_date": day,
        "inning": at_bat // 12 + 1,
        "inning_topbot": ("Top", "Bot")[(at_bat // 6 + (rng.random() < 0.01)) % 2],
        "description": rng.choice(
            ["ball", "ball", "foul", "hit_into_play", "hit_into_play", "Foul", None]
        ),
        "delta_run_exp": rng.choices([rng.gauss(0, 0.2), None, NAN], [96, 2, 2])[0],
        "home_team": f"T{game % 3}",
        "bat_score": score,
        "post_bat_score": score + (rng.random() < 0.1),
        "launch_speed": rng.choice([None, NAN, 80.0, 90.0, 95.0, 100.0]),
        "play_text": rng.choice([None, "", ' a "quote", \\ and\r\na break ']),
        "received_at": datetime(day.year, day.month, day.day)
        + timedelta(hours=rng.choice([6, 23, 47, 48, 2500])),
    }
    if row["pitch_type"] == "KN":
        row["release_extension"] = None
    corruptions = [
        {},
        {"pitch_type": None},
        {"release_speed": NAN},
        {"plate_x": None},
        {"release_spin_rate": 9e3},
    ]
    return row | rng.choices(corruptions, [94, 3, 1, 1, 1])[0]


def random_feed(seed: int, n_games: int) -> list[dict]:
    """Generate feed records in random file order. A third of them are duplicates of a single pitch key."""
    rng = Random(seed)
    keys = [
        key
        for key in product(range(n_games), range(1, 72), range(1, 5))
        if rng.random() < 0.97
    ]
    keys += rng.sample(keys, len(keys) // 10)
    keys += [keys[0]] * (len(keys) // 2)
    row_ids = rng.sample(range(3 * len(keys)), len(keys))
    return [
        _random_feed_row(rng, *key) | {"row_id": row_id}
        for key, row_id in zip(keys, row_ids, strict=True)
    ]


def random_revisions(seed: int, n: int) -> list[dict]:
    """Generate revisions with tied timestamps, duplicates, deletes, upserts after deletes and inserts."""
    rng, rows = Random(seed), []
    for revision_id in rng.sample(range(2 * n), n):
        row = _random_feed_row(
            rng, rng.choice([1, 2, 999]), rng.randint(1, 30), rng.randint(1, 2)
        )
        change_kind = rng.choice(["upsert", "upsert", "delete", "Delete"])
        revised_at = datetime(2025, 1, rng.randint(1, 3))
        rows.append(
            row
            | {
                "revision_id": revision_id,
                "revised_at": revised_at,
                "change_kind": change_kind,
            }
        )
    return rows + rng.sample(rows, n // 5)


def write_edge_case_league(data_dir: Path) -> str:
    """Write a complete dataset, just large enough for buckets to reach minimum support and batters to qualify."""
    # The player names are fictional.
    players = [
        (1, *FEATURED_BATTER.lower().split()),
        (5, *FEATURED_BATTER.upper().split()),
        (2, "ana, jr", "o'dell"),
    ]
    players += [
        (3, None, "solo"),
        (4, "émile", "van der  berg"),
        (4, "émile", "van der  berg"),
        (99, "never", "batted"),
    ]
    name_requests = [
        FEATURED_BATTER,
        "ÉMILE VAN DER  BERG",
        "emile van der  berg",
        "solo",
        "never batted",
        "",
        None,
    ]
    states = [
        (f"{bases:03b}", outs, (bases + 2) * (3 - outs) / 16)
        for bases, outs in product(range(7), range(3))
    ]
    model = random_model(seed=1, depths=[0, 1, 3, 6, 4])

    write(data_dir, random_feed(seed=2, n_games=21))
    write(data_dir, random_revisions(seed=3, n=400), schema.REVISIONS)
    write(data_dir, random_features(seed=4, n=5500), schema.FEATURES)
    write(data_dir, map(asdict, model.encoding.slots), schema.MODEL_SLOTS)
    write(
        data_dir,
        model.nodes.sample(frac=1, random_state=5).to_dict("records"),
        schema.MODEL_NODES,
    )
    lookups = (
        (schema.PLAYERS, players),
        (schema.NAME_REQUESTS, enumerate(name_requests)),
        (schema.RUN_EXPECTANCY, states),
    )
    for table, rows in lookups:
        write(
            data_dir,
            (dict(zip(table.columns, row, strict=True)) for row in rows),
            table,
        )
    return str(data_dir)
