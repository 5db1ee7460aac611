"""String expressions for null markers, artist credit parsing and song join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheet and DataFrame exports use for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace; U+3000 is the highest such code point. Spark's trim only removes spaces.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Punctuation left around names after splitting a list-formatted credit such as ['A', 'B'].
LIST_PUNCTUATION = "'\"[]"

UNKNOWN_ARTIST = "Unknown"


def null_if_missing(text: Column) -> Column:
    """Replace exact matches of ``NULL_MARKERS`` with null, without trimming first."""
    markers = F.expr(f"array{NULL_MARKERS}")
    return F.when(~F.array_contains(markers, text), text)


def strip(text: Column, characters: str = WHITESPACE_CHARS) -> Column:
    """Trim any of ``characters`` from both ends of the text."""
    return F.btrim(text, F.lit(characters))


def comparable(text: Column) -> Column:
    """Normalize text for comparison by lowercasing and trimming it. Accents are preserved."""
    return strip(F.lower(text))


def primary_artist(credit: Column) -> Column:
    """Extract the first credited artist, preserving case; ``Unknown`` if the credit is null."""
    first_artist = F.regexp_extract(credit, "^[^;,]*", 0)
    return F.coalesce(
        strip(strip(first_artist), LIST_PUNCTUATION), F.lit(UNKNOWN_ARTIST)
    )


def split_artist_credit(credit: Column) -> Column:
    """Split a credit into artist names in their original order, keeping blanks and duplicates."""
    return F.transform(
        F.split(credit, "[;,]"),
        lambda name: strip(name, WHITESPACE_CHARS + LIST_PUNCTUATION),
    )


def credited_names(credit: Column) -> Column:
    """Return the distinct lowercase artist names in a credit, sorted by code point."""
    return F.sort_array(
        F.array_distinct(F.array_remove(split_artist_credit(F.lower(credit)), ""))
    )


def match_key(title: Column, artist: Column) -> Column:
    """Build the join key that matches catalogue tracks to chart entries."""
    return F.concat(comparable(title), F.lit("|"), comparable(artist))
