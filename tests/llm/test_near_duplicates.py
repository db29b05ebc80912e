"""Test the SimHash and embedding pigeonhole joins and their connected components against brute force."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest, lit
from xxhash import xxh64_intdigest

from platewise.llm import embeddings, hamming, queries, simhash
from platewise.llm.components import connected_components
from platewise.llm.subspaces import Subspaces, normalize_rows
from platewise.llm.tiles import partition_into_tiles
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    prose,
    brute_force_components,
    table,
    with_conflicting_columns,
)
from tests.rows import NAN, collect_as_dict, records
from tests.test_lost_executors import simulate_executor_loss


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = Random(1)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(450, 500)),
        (900, 901),
        (901, 900),
        (77, 77),
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["node", "parent"])
    )
    expected = (
        dict.fromkeys(range(-19, 20), -20)
        | dict.fromkeys(range(451, 501), 450)
        | {901: 900}
    )
    assert (
        collect_as_dict(
            connected_components(edges_df, links_per_task=10), "node", "component"
        )
        == expected
    )


def test_tiling_splits_skewed_bucket_and_generates_each_pair_once(spark):
    df = spark.range(240).withColumn("key", greatest(col("id") - 200, lit(0)))
    tiled = partition_into_tiles(df, ["key"], 20).toPandas()
    assert tiled.groupby(["key", "tile"]).size().max() <= 60
    pairs = tiled.merge(tiled, on=["key", "tile"]).query(
        "id_x < id_y and side_x + side_y == 0"
    )
    assert len(pairs) == len(pairs.drop_duplicates(["id_x", "id_y"])) == 201 * 200 // 2


def simhash_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], distance: int = 3) -> dict[int, int]:
    ids = range(len(fingerprints))
    return brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    )


def skewed_fingerprints(n: int) -> np.ndarray:
    """Generate random walks of up to five bit flips per step; most starting values share their upper 32 bits."""
    rng, fingerprints = Random(2), []
    while len(fingerprints) < n:
        value = (
            rng.getrandbits(64)
            if rng.random() < 0.2
            else 0xF00DCAFE << 32 | rng.getrandbits(32)
        )
        for _ in range(rng.randint(1, 8)):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            fingerprints.append(value)
    rng.shuffle(fingerprints)
    return np.array(fingerprints, np.uint64)


class TestSimHash:
    @staticmethod
    def frame(spark, fingerprints: np.ndarray):
        return spark.createDataFrame(
            pa.table(
                {"id": range(len(fingerprints)), "fingerprint": fingerprints.view("i8")}
            )
        )

    def test_query_matches_brute_force_after_executor_loss(self, spark, tmp_path):
        originals = [
            prose(seed, 900).replace(" the ", " THE\t", 5) for seed in range(4)
        ]
        edited = [
            text.replace(" of ", " by ", n_edits)
            for text, n_edits in product(originals, range(8))
        ]
        texts = [*EDGE_CASE_TEXTS, *edited, "x y " * 70_000]
        fingerprints = list(map(simhash_by_hand, texts))
        components = reference_components(fingerprints)
        assert len(set(components.values())) < len(set(fingerprints))

        result = queries.simhash_duplicates(
            spark, write_data_folder(tmp_path, documents=table(texts))
        )
        simulate_executor_loss(spark)
        expected = {
            doc_id: (f"{value:016x}", components[doc_id])
            for doc_id, value in enumerate(fingerprints)
        }
        assert (
            collect_as_dict(result, "doc_id", "fingerprint", "component_id") == expected
        )

    @pytest.mark.parametrize(
        ("distance", "n_partitions", "tile_rows"),
        [(3, None, 30), (3, 3, 4096), (4, 2, 30)],
    )
    def test_bit_partitioning_and_tiling_preserve_components(
        self, spark, at_scale, distance, n_partitions, tile_rows
    ):
        fingerprints = skewed_fingerprints(1200)
        result = simhash.group_fingerprints(
            self.frame(spark, fingerprints), distance, n_partitions, tile_rows
        )
        assert collect_as_dict(result, "id", "component_id") == reference_components(
            fingerprints.tolist(), distance
        )

    def test_probe_plan_groups_correlated_bits_and_skips_their_skewed_buckets(
        self, spark
    ):
        rng = np.random.default_rng(3)
        correlated_mask = hamming.bit_mask(range(0, 64, 4))
        fingerprints = rng.integers(
            -(2**63), 2**63, 4000
        ) & ~correlated_mask | correlated_mask * rng.integers(0, 2, 4000)
        plan = simhash.plan_probes(self.frame(spark, fingerprints), 3)
        thresholds = plan.thresholds(fingerprints)
        assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
        assert (thresholds[0] == -1).all() and (
            thresholds.sum(axis=0) == 3 - 4 + 1
        ).all()

    def test_threshold_allocation_minimizes_cost(self):
        costs = np.random.default_rng(5).random((3, 5, 40)).cumsum(axis=1)
        feasible = [steps for steps in product(range(5), repeat=3) if sum(steps) == 4]
        optimal = [
            min(feasible, key=lambda steps: costs[range(3), steps, case].sum())
            for case in range(40)
        ]
        np.testing.assert_array_equal(hamming.allocate_thresholds(costs).T + 1, optimal)

    def test_verification_matches_brute_force_for_small_and_large_buckets(self):
        values = skewed_fingerprints(900).view("i8")
        sizes = np.array([3, 500, 1, 64, 63, 200, 5])
        ends = np.repeat(sizes.cumsum(), sizes)
        starts = ends - np.repeat(sizes, sizes)
        values = values[: len(ends)]
        matches = np.hstack(
            list(simhash._find_matches_in_ranges(values, values, starts, ends, 3))
        )
        is_match = (np.bitwise_count((values[:, None] ^ values).view("u8")) <= 3) & (
            ends[:, None] == ends
        )
        assert sorted(matches.T.tolist()) == np.argwhere(is_match).tolist()

    def test_bit_partition_count_decreases_with_corpus_size(self):
        assert [
            hamming.choose_partition_count(n, 3) for n in (10**5, 10**8, 10**10)
        ] == [4, 3, 2]

    def test_deduplication_keeps_one_row_per_group_and_preserves_columns(self, spark):
        texts = [prose(1), prose(1), prose(2), prose(2), prose(1), None, ""]
        docs = with_conflicting_columns(
            documents(spark, texts, ids=[7, 3, 5, 5, None, 9, 8]),
            "id",
            "kept",
            "fingerprint",
        )
        deduplicated = simhash.drop_near_duplicates(docs)
        assert deduplicated.columns == docs.columns
        assert Counter(row["doc_id"] for row in records(deduplicated)) == Counter(
            [3, 5, None, 8]
        )
        assert records(simhash.drop_near_duplicates(documents(spark, []))) == []


def clustered_vectors(n: int, n_dims: int) -> np.ndarray:
    """Generate clusters with cosine similarities above and below 0.98; the first holds a third of the vectors."""
    rng = np.random.default_rng(n_dims)
    centers = rng.normal(size=(n // 8, n_dims))[
        np.where(np.arange(n) % 3, rng.integers(0, n // 8, n), 0)
    ]
    noise = rng.normal(size=(n, n_dims)) * rng.uniform(0.05, 0.2, (n, 1))
    return (centers + noise) * rng.uniform(1, 9, (n, 1))


def vector_table(
    vectors: list,
    labels: list,
    ids: list | None = None,
    kind: pa.DataType = pa.float64(),
) -> pa.Table:
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "label": pa.array(labels, pa.int32()),
    }
    return pa.table({**columns, "embedding": pa.array(vectors, pa.list_(kind))})


class TestEmbeddings:
    @pytest.mark.parametrize(
        ("n_dims", "block_dims", "cell_rows"), [(64, 8, 4096), (21, 4, 12)]
    )
    def test_links_and_components_match_brute_force(
        self, spark, at_scale, n_dims, block_dims, cell_rows
    ):
        vectors = clustered_vectors(600, n_dims)
        labels = np.arange(600) % 2
        vectors[500:] = vectors[np.arange(100) % 8]
        cosines = vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
        adjacency = (
            (cosines >= 0.98) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
        )
        components = brute_force_components(range(600), lambda i, j: adjacency[i, j])

        df = with_conflicting_columns(
            spark.createDataFrame(vector_table(vectors.tolist(), labels)),
            "id",
            "vector",
        )
        result = embeddings.find_near_duplicates(df, 0.98, block_dims, cell_rows)
        assert collect_as_dict(result, "vec_id", "n_links", "component_id", "kept") == {
            vec_id: (adjacency[vec_id].sum(), component, vec_id == component)
            for vec_id, component in components.items()
        }

    @pytest.mark.parametrize("halvings", [0, 3, 8, 13, 40])
    def test_nearby_points_are_paired_in_exactly_one_cell(self, halvings):
        space = Subspaces(64, 8, 0.98)
        points = space.rotate(normalize_rows(clustered_vectors(240, 64)))[
            :, space.blocks[2]
        ]
        rows, cells, is_primary = space.cells(points, 2, halvings)
        primary_cells = dict(zip(rows[is_primary], cells[is_primary], strict=True))
        assignments = set(zip(rows, cells, strict=True))
        assert is_primary.sum() == len(primary_cells) == 240
        for i, j in np.argwhere(
            ((points[:, None] - points) ** 2).sum(axis=2) <= space.budgets[2]
        ):
            assert (
                sum(
                    {(i, cell), (j, cell)} <= assignments
                    for cell in {primary_cells[i], primary_cells[j]}
                )
                == 1
            )

    def test_invalid_vectors_never_match_and_extreme_magnitudes_do(self, spark):
        invalid = [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, NAN],
            [1.0, float("inf")],
            [float("-inf"), 1.0],
        ] * 2
        vectors = [
            [1e300, 1e300],
            [1e-300, 1e-300],
            [2.0, 2.0],
            [2.0, 2.0],
            [1.0, 1.0, 0.0],
            *[[1.0, 1.0]] * 3,
            *invalid,
        ]
        ids = [0, 1, 2, 2, 4, None, 6, 7, *range(8, 22)]
        labels = [0] * 6 + [None, None] + [0] * 14
        result = embeddings.find_near_duplicates(
            spark.createDataFrame(vector_table(vectors, labels, ids))
        )
        expected = [
            (0, 3, 0, True),
            (1, 3, 0, False),
            (2, 3, 0, False),
            (2, 3, 0, False),
        ]
        assert Counter(map(tuple, result.collect())) == Counter(
            expected + [(n, 0, n, True) for n in ids[4:]]
        )
        assert (
            records(
                embeddings.find_near_duplicates(
                    spark.createDataFrame(vector_table([], []))
                )
            )
            == []
        )

    def test_query_matches_reference_sql(self, spark, tmp_path):
        vectors = [*clustered_vectors(200, 64).tolist(), None, [0.0] * 64, [NAN] * 64]
        labels = [None if vec_id % 50 == 1 else vec_id % 2 for vec_id in range(203)]
        data_dir = write_data_folder(
            tmp_path, embeddings=vector_table(vectors, labels, kind=pa.float32())
        )
        assert_same_rows(
            queries.embedding_duplicates(spark, data_dir),
            run_sql(queries.EMBEDDING_DUPLICATES_SQL, data_dir),
        )
