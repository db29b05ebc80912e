from __future__ import annotations

from collections import Counter
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from platewise.llm import mixing, queries
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_as_dict, records


def reference_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Allocate ``total`` by weight, capping each target at twice its source size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (total - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_query_matches_reference_targets(spark, tmp_path):
    rng = Random(1)
    names = [
        "",
        "B",
        "a",
        "hot",
        "src10",
        "src2",
        "wordless",
        "é",
        "\uffff",
        "😀",
        None,
    ]
    sources = rng.choices(names, [2, 9, 1, 30, 12, 5, 1, 9, 3, 14, 4], k=400)
    texts = [
        None if source == "wordless" else "w " * rng.randrange(300)
        for source in sources
    ]
    docs = table(
        [*texts, *EDGE_CASE_TEXTS, "w\t" * 30_000],
        sources=sources + ["hot"] * (len(EDGE_CASE_TEXTS) + 1),
    )
    mixed = queries.source_mix(spark, write_data_folder(tmp_path, documents=docs))
    assert not any(
        keyword in mixed._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )

    rows = records(mixed, "doc_id")
    sizes = Counter()
    sampled_sizes = Counter()
    for row, text in zip(rows, docs["text"].to_pylist(), strict=True):
        assert (
            0
            <= row["taken"]
            <= 2 * row["size"]
            == 2 * len((text or "").encode().split())
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(
        sizes, dict(zip(names, cycle([3, 1, 2]))), 1.5 * sizes.total()
    )
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert sampled_sizes == pytest.approx(targets, abs=0.51)


def test_schedule_fills_blocks_and_interleaves_sources_by_weight(spark, at_scale):
    rng = Random(2)
    weights = {"a": 5, "b": 2, None: 1}
    texts = ["x" * rng.randrange(1, 90) for _ in range(900)]
    docs = documents(spark, texts, sources=["a", "b", None, "unwanted"] * 225)
    settings = {
        "weights": weights,
        "budget": 0.7,
        "block_size": 32,
        "size": col("n_chars"),
    }
    mix = mixing.mix_sources(
        with_conflicting_columns(docs, "id", "size", "slot"), **settings
    )
    schedule = (
        mix.schedule.toPandas()
        .fillna({"source": "none"})
        .sort_values(["slot", "block_offset"])
    )

    slots = schedule.groupby("slot").agg(
        source=("source", "first"), n=("source", "nunique"), length=("length", "sum")
    )
    assert (slots["n"] == 1).all() and (
        slots.groupby("source").head(-1)["length"] == 32
    ).all()
    for offset_col, group_keys in (
        ("block_offset", "slot"),
        ("doc_offset", ["doc_id", "epoch"]),
    ):
        assert (
            schedule[offset_col]
            == schedule.groupby(group_keys)["length"].cumsum() - schedule["length"]
        ).all()
    for source, share in (("a", 5 / 8), ("b", 2 / 8), ("none", 1 / 8), ("unwanted", 0)):
        assert (
            np.abs(
                (slots["source"] == source).cumsum()
                - share * np.arange(1, len(slots) + 1)
            ).max()
            < 5
        )
    assert not schedule.query("source == 'b'")["doc_id"].is_monotonic_increasing
    assert_same_rows(
        mixing.mix_sources(docs.repartition(5), **settings).schedule, mix.schedule
    )


def test_handles_duplicate_ids_null_ids_and_budget_above_caps(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", "c", None], ids=[1, 1, None, 3]), "row", "key"
    )
    mix = mixing.mix_sources(docs, [1], budget=9)
    assert collect_as_dict(mix.documents, "doc_id", "target", "taken") == {
        1: (6, 4),
        None: (6, 2),
        3: (6, 0),
    }
    resampled = mixing.resample_by_mix(docs, mix)
    assert resampled.columns == docs.columns
    assert Counter(row["doc_id"] for row in records(resampled)) == {1: 2, None: 2}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert records(mixing.mix_sources(documents(spark, []), [1]).documents) == []
    empty_text_mix = mixing.mix_sources(documents(spark, [""]), [1])
    assert collect_as_dict(empty_text_mix.documents, "doc_id", "target", "taken") == {
        0: (0, 0)
    }
    with pytest.raises(ValueError, match="negative"):
        mixing.mix_sources(documents(spark, []), {"web": -1})
