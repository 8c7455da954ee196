"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.session import create_small_dataframe

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = "text_hash document words lines block fingerprint keeper stays score found kind host leaks n a.b".split()

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu")


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, edits: int, seed: int) -> str:
    """Return the text with ``edits`` randomly chosen words replaced by new words."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), edits):
        words[index] = f"new{seed}at{index}".translate(
            str.maketrans("0123456789", "bcdfghjqwx")
        )
    return " ".join(words)


# Covers null, empty, whitespace-only and very long texts, a null ID, a duplicate row, and two texts sharing an ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, generate_text(1, 30_000)),
    (9005, "Één WOORD\u00a0samen \U0001f600 漢字\x1c\x00"),
    (None, generate_text(2, 60)),
    (9006, generate_text(3, 60)),
    (9006, generate_text(3, 60)),
    (9007, generate_text(4, 60)),
    (9007, generate_text(5, 60)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string" + extra_schema)
    )


def with_extra_values(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows expected from an operator that passes through all columns of :func:`make_corpus_df`."""
    return [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in rows]
