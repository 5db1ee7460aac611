"""Main text extraction from web pages by two-pass block classification (Pomikalek 2011).

The first pass classifies each block by length, link density and stop-word density. The second
resolves ambiguous blocks from their nearest good or bad neighbours. If the markup identifies
boilerplate or an article, both passes run only on the resulting content zone.

Only HTML parsing runs in Python. The rules are per-row column expressions, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tunemill.llm.batches import apply_text_udf
from tunemill.llm.columns import array_sum, let
from tunemill.llm.html_blocks import (
    ARTICLE,
    BLOCK_TYPE,
    FURNITURE,
    MAIN,
    UNMARKED,
    parse_html_blocks,
)

GOOD, BAD, NEAR_GOOD, SHORT = "G", "B", "n", "s"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple(
    """a about all an and are as at be but by can for from had has have he her his i if in is it its
    not of on or she so that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist
    mit nach nicht sich sie sind und von war wie wird zu zum
    au aux avec ce dans de du elle en est et il la le les mais ne ou par pas plus pour que qui
    se son sont sur un une à
    al como con del el las lo los más no para pero por su sus una y""".split()
)


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    stop_words: tuple[str, ...] = STOP_WORDS
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.04
    high_stop_density: float = 0.12
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7


def _select_content_zone(blocks: Column) -> Column:
    """Return the narrowest zone with over 25% of the non-link text, or a title and a paragraph."""

    def sum_non_link_length(subset: Column) -> Column:
        return array_sum(
            subset, lambda block: F.octet_length(block["text"]) - block["link_chars"]
        )

    def is_content_zone(zone: int) -> Column:
        zone_blocks = F.filter(blocks, lambda block: block["zone"] >= zone)
        has_title_and_body = F.array_contains(
            zone_blocks["tag"], "h1"
        ) & F.array_contains(zone_blocks["tag"], "p")
        return has_title_and_body | (
            4 * sum_non_link_length(zone_blocks) > sum_non_link_length(blocks)
        )

    return (
        F.when(is_content_zone(ARTICLE), ARTICLE)
        .when(is_content_zone(MAIN), MAIN)
        .otherwise(UNMARKED)
    )


def _add_block_metrics(block: Column, thresholds: BlockThresholds) -> Column:
    def compute_stop_density(words: Column) -> Column:
        normalized = F.transform(
            words, lambda word: F.lower(F.rtrim(word, F.lit(".,;:!?")))
        )
        return F.size(
            F.filter(normalized, lambda word: word.isin(*thresholds.stop_words))
        ) / F.size(words)

    density = let(F.split(block["text"], " "), compute_stop_density)
    return block.withField("chars", F.length(block["text"])).withField(
        "stop_density", density
    )


def _classify_block(
    block: Column,
    in_content_zone: Column,
    lacks_stop_words: Column,
    thresholds: BlockThresholds,
) -> Column:
    """Return a block's context-free label.

    Stop-word density is ignored on pages with hardly any stop words (``lacks_stop_words``), such
    as those in an unsupported language, because it carries no signal there.
    """
    max_link_density = F.when(
        in_content_zone, thresholds.max_article_link_density
    ).otherwise(thresholds.max_link_density)
    is_prose = lacks_stop_words | (
        block["stop_density"] >= thresholds.high_stop_density
    )
    is_long = block["chars"] >= thresholds.long_chars
    return (
        F.when((block["tag"] == "h1") & (block["zone"] == ARTICLE), GOOD)
        .when(block["link_chars"] > max_link_density * block["chars"], BAD)
        .when((block["tag"] == "h1") & ~in_content_zone, GOOD)
        .when(block["chars"] < thresholds.short_chars, SHORT)
        .when(is_prose & (is_long | in_content_zone), GOOD)
        .when(
            is_prose | (block["stop_density"] >= thresholds.low_stop_density), NEAR_GOOD
        )
        .when(is_long & ~in_content_zone, BAD)
        .otherwise(SHORT)
    )


def _filter_blocks_by_context(blocks: Column, in_content_zone: Column) -> Column:
    """Filter blocks by their own and their neighbours' labels, preserving order.

    An ambiguous block is kept between two good neighbours and dropped between two bad ones. If the
    neighbours differ, a heading takes the label of the next one. Any other block is then kept if it
    is near-good, is in a declared content zone, or shares its container with the good neighbour.
    """
    # Boundaries count as good in a declared content zone, or on a page with no good blocks.
    boundary_label = F.when(
        in_content_zone | ~F.array_contains(blocks["label"], GOOD), GOOD
    ).otherwise(BAD)
    sentinel = F.array(
        F.struct(boundary_label.alias("label"), F.lit(-1).alias("container"))
    )
    resolved = F.transform(
        F.filter(blocks, lambda block: block["label"].isin(GOOD, BAD)),
        lambda block: F.struct(
            *(block[name].alias(name) for name in ("label", "container"))
        ),
    )
    # Split the label string before each GOOD or BAD to get a running count of resolved blocks.
    runs = F.split(F.concat_ws("", F.lit(SHORT), blocks["label"]), f"(?=[{GOOD}{BAD}])")
    resolved_counts = F.flatten(
        F.transform(runs, lambda run, count: F.array_repeat(count, F.length(run)))
    )

    def should_keep(block: Column, prev_block: Column, next_block: Column) -> Column:
        good_neighbour = F.when(prev_block["label"] == GOOD, prev_block).otherwise(
            next_block
        )
        is_likely_content = (
            in_content_zone
            | (block["label"] == NEAR_GOOD)
            | (block["container"] == good_neighbour["container"])
        )
        return (
            F.when(block["label"].isin(GOOD, BAD), block["label"] == GOOD)
            .when(
                prev_block["label"] == next_block["label"], next_block["label"] == GOOD
            )
            .when(block["tag"].rlike("^h[1-6]$"), next_block["label"] == GOOD)
            .otherwise(is_likely_content)
        )

    def filter_blocks(neighbours: Column, counts: Column) -> Column:
        return F.filter(
            blocks,
            lambda block, i: should_keep(
                block, neighbours[counts[i + 1]], neighbours[counts[i + 1] + 1]
            ),
        )

    return let(
        F.concat(sentinel, resolved, sentinel),
        lambda padded: let(resolved_counts, lambda n: filter_blocks(padded, n)),
    )


def _select_main_blocks(blocks: Column, thresholds: BlockThresholds) -> Column:
    def classify_and_filter(with_metrics: Column, in_content_zone: Column) -> Column:
        is_low_density = (
            F.array_max(with_metrics["stop_density"]) < thresholds.high_stop_density
        )
        labelled = let(
            is_low_density,
            lambda lacks_stop_words: F.transform(
                with_metrics,
                lambda b: b.withField(
                    "label",
                    _classify_block(b, in_content_zone, lacks_stop_words, thresholds),
                ),
            ),
        )
        return let(
            labelled, lambda arr: _filter_blocks_by_context(arr, in_content_zone)
        )

    def select_from_zone(candidates: Column, zone: Column) -> Column:
        # The title may be just outside the element that contains the article.
        title_in_zone = F.exists(
            candidates, lambda b: (b["zone"] >= zone) & (b["tag"] == "h1")
        )
        zone_blocks = let(
            title_in_zone,
            lambda has_title: F.filter(
                candidates,
                lambda b: (b["zone"] >= zone) | (~has_title & (b["tag"] == "h1")),
            ),
        )
        with_metrics = F.transform(
            zone_blocks, lambda block: _add_block_metrics(block, thresholds)
        )
        return let(with_metrics, lambda arr: classify_and_filter(arr, zone > UNMARKED))

    return let(
        F.filter(blocks, lambda block: block["zone"] != FURNITURE),
        lambda candidates: let(
            _select_content_zone(candidates),
            lambda zone: select_from_zone(candidates, zone),
        ),
    )


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    The text contains the retained blocks in page order, one per line. It is empty for null HTML and
    boilerplate-only pages. Malformed markup is parsed on a best-effort basis. Rows with null or
    duplicate ids and URLs are preserved.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(f"array<{BLOCK_TYPE}>"))

    def parse_batch(markups: pa.Array) -> pa.Array:
        return pa.array(
            [parse_html_blocks(markup) for markup in markups.to_pylist()], arrow_type
        )

    blocks = apply_text_udf(parse_batch, f"array<{BLOCK_TYPE}>", "html").alias("blocks")
    text = F.concat_ws(
        "\n", _select_main_blocks(F.col("blocks"), thresholds)["text"]
    ).alias("text")
    return pages.select("page_id", "url", blocks).select("page_id", "url", text)
