"""Test corpus operator recovery from task failures and executor loss. All texts and addresses are synthetic."""

from __future__ import annotations

import pytest

from platewise.llm import mixing, sanitization, simhash, storage
from tests.comparison import assert_same_rows
from tests.llm.samples import documents, prose
from tests.test_lost_executors import simulate_executor_loss

OPERATORS = {
    "near duplicates": simhash.find_near_duplicates,
    "personal data": lambda docs: sanitization.sanitize(docs).select(
        "doc_id", "sanitized"
    ),
    "mixing": lambda docs: mixing.mix_sources(docs, [2, 1], block_size=64).schedule,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_rebuilt_from_shared_storage(spark, name):
    texts = [
        f"{prose(seed % 12)} luthier ada{seed % 6}@example.com" for seed in range(30)
    ]
    result = OPERATORS[name](
        documents(spark, texts, sources=["a", "b"] * 15).repartition(3)
    )
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


def test_failed_write_leaves_directory_unchanged(tmp_path):
    def yield_chunk_then_fail():
        yield b"half a file"
        raise InterruptedError

    (tmp_path / "earlier.tokens").touch()
    with pytest.raises(InterruptedError):
        storage.publish_file(tmp_path.as_uri(), 0, ".tokens", yield_chunk_then_fail())
    assert [path.name for path in tmp_path.iterdir()] == ["earlier.tokens"]
