"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import arrow_to_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row score kept features digest owner identity verdict parts blocks length ids"
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re mi lo sun ver an del"
) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    separators = rng.choices(
        [" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=num_words - 1
    ) + ["."]
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3))) + sep
        for sep in separators
    )


# Null, blank, very short, non-ASCII and very long texts, including null and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "Word"),
    (5, "WORD"),
    (6, "ÉCOLE école straße \U0001f3a7 語語 \x00\x1f\x7f  x"),
    (7, "12 34 -- 56 !!"),
    (8, "x" * 70_000),
    (9, generate_text(1, 60_000)),
    (10, "again " * 3000),
    (11, generate_text(2, 80)),
    (11, generate_text(2, 80)),
    (11, generate_text(3, 90)),
    (None, generate_text(4, 70)),
    (None, None),
    (-(2**63), generate_text(2, 80)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    df = spark.createDataFrame(
        list(rows), f"doc_id long, text string {extra_schema}"
    ).coalesce(3)
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), F.lit("extra"))
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return arrow_to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )
