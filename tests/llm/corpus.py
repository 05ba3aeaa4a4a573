"""Synthetic documents for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor before block bucket cell chunk class_id copies digest document first group item_id layout node part "
    "range_id rank score shard site size text_hash toxic weight"
).split()

_SYLLABLES = [
    consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiouéü"
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        extra_columns | {"meta.data": F.create_map(F.lit("kind"), F.lit("extra"))}
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns that expose name collisions and other column-handling bugs."""
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows, duplicate IDs and int64 boundary IDs."""
    rng = random.Random(7)
    shared_text = random_text(rng, 120)
    duplicate_text = random_text(rng, 90)
    return [
        (-(2**63), shared_text),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, random_text(rng, 80)),
        (6, f"{random_text(rng, 80)}\n{shared_text}"),
        (None, shared_text),
        (None, random_text(rng, 70)),
        (None, None),
        (7, f"{random_text(rng, 30_000)} {shared_text} {random_text(rng, 10)}"),
        (8, "la " * 3000),
        (9, "x" * 70_000),
        (10, "東京 🙂 \x00 İ " * 40),
        (2**63 - 1, f"  {shared_text.replace(' ', '  ')}\n"),
    ]


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each maximal run of true flags."""
    boundaries = [
        i
        for i, (previous, current) in enumerate(zip([False, *flags], [*flags, False]))
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
