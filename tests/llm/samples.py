"""Small test corpora and a brute-force connected components reference. All text is synthetic."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from platewise.llm.chunking import DEFAULT_TOKENIZER

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "\n\nÉcole\u00a0ÉCOLE İstanbul ß\u2003x\x1cy\x85z\r\n",
    "😀 a😀b 漢字 e\u0301 \x00 nul",
    "it's <|endoftext|> we'll\n\n<|endoftext|>  x  \n y.\nZ,",
    "a" * 20_000,
]

_SYLLABLES = "ba ke mi no tu sha ren lo di var pe qui".split()
_COMMON_WORDS = "the of and to in".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate text from random pseudo-words and stop words, with 12 words per line."""
    rng = Random(seed)
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def table(
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    sources: Sequence | None = None,
) -> pa.Table:
    """Build an Arrow table of documents, numbered from 0 unless ``ids`` is given."""
    columns = [
        ids or range(len(texts)),
        texts,
        ["en"] * len(texts),
        sources or ["web"] * len(texts),
    ]
    return pa.table(
        [*map(list, columns), [None if text is None else len(text) for text in texts]],
        schema=DOCUMENTS,
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    return spark.createDataFrame(table(texts, **columns))


def write_data_folder(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one whose name needs quoting."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def load_library_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_components(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component using pairwise comparison."""
    ids, components = sorted(ids), {}
    for root in ids:
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in ids
                if other not in components and has_edge(node, other)
            ]
            components |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return components
