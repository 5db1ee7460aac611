"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column, map_fn: Callable[[Column], Column]) -> Column:
    """Apply ``map_fn`` to each array element and sum the integer results."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + map_fn(x))


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate IDs.

    It sorts by ``doc_id``, nulls last, and is equal only for rows with the same ID and text.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.md5(sanitize_text()).alias("digest"),
    )
