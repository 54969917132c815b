"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "doc_rank text_hash document page outcome spans start end anchor count digest kept score component_id n_words"
    " delivery host shape template content lot toxic usable copies ids word words n part turns fault audit cost"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(rng: random.Random, word_count: int, vocabulary: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(word_count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_edge_case_docs(rng: random.Random) -> list[Doc]:
    """Generate nulls, blanks, very long texts and words, and duplicate rows and ids. Non-null ids are negative or huge."""
    shared_text = generate_text(rng, 120)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "one"),
        (-5, "ÄÖÜ é ß 日本語 \x00 🙂"),
        (-6, generate_text(rng, 30_000)),
        (-7, "y" * 20_000),
        (-8, shared_text),
        (-8, shared_text),
        (-9, generate_text(rng, 40)),
        (-9, f"{generate_text(rng, 200)} {shared_text}"),
        (None, shared_text),
        (None, generate_text(rng, 40)),
        (None, None),
        (2**62, shared_text.replace(" ", "\n ")),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to expose name collisions in operators."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def canonicalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each id in `edges` to the minimum id in its connected component."""
    components: dict = {}
    for left, right in edges:
        if components.setdefault(left, {left}) is not components.setdefault(
            right, {right}
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {member: min(members) for member, members in components.items()}
