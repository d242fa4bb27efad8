"""Small corpora for testing the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "words",
    "n_lines",
    "digest",
    "original",
    "length",
    "keep",
    "size",
    "_salt",
    "a.b c",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = make_df(spark, rows, "doc_id long, text string").repartition(partitions)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and empty texts, null IDs, a duplicate row, a duplicate ID and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (None, "A row without an id"),
        (None, None),
        (9004, "The same row twice"),
        (9004, "The same row twice"),
        (9005, "One id"),
        (9005, "with two different texts"),
        (-9006, "ÉCOLE école Σίσυφος İstanbul 漢字 🙂\u00a0no\u2003break\x00nul"),
        (9007, generate_text(9007, 60_000)),
    ]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
