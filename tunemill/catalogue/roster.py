"""Match tracked artist names against free-text artist credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roster names are embedded in the query plan as literals, so their number must be capped.
MAX_ROSTER_SIZE = 10_000


def _escape_regex(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


class Roster:
    """The tracked artists, matched against credits by case-insensitive substring search."""

    def __init__(self, names: DataFrame):
        self.names = names.select(
            "roster_name", F.lower("roster_name").alias("needle")
        ).dropna()
        rows = self.names.take(MAX_ROSTER_SIZE + 1)
        if len(rows) > MAX_ROSTER_SIZE:
            raise ValueError(f"A roster may have at most {MAX_ROSTER_SIZE} names")
        self._needles = sorted({row.needle for row in rows})

    def with_flag(
        self, df: DataFrame, credit_column: str, flag_column: str
    ) -> DataFrame:
        """Add ``flag_column``: whether the credit contains a roster name (false for null credits)."""
        pattern = "|".join(["(?!)", *map(_escape_regex, self._needles)])
        return df.withColumn(
            flag_column, F.coalesce(F.lower(credit_column).rlike(pattern), F.lit(False))
        )

    def with_mentions(self, df: DataFrame, credit_column: str) -> DataFrame:
        """Add ``mentions``: the distinct lowercased roster names found in the credit."""
        roster_names = F.lit(self._needles).cast("array<string>")
        return df.withColumn(
            "mentions",
            F.filter(roster_names, lambda name: F.lower(credit_column).contains(name)),
        )
