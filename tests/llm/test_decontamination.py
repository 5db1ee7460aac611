"""Test join-based benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

from random import Random

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, words_of
from tunemill.llm.decontamination import drop_contaminated, find_contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    doc_id: int | None, text: str | None, items: list[tuple], window: int
) -> tuple:
    words, hit_positions, matched_ids = words_of(text, WORD), set(), set()
    for item_id, item_text in items:
        item_words = words_of(item_text, WORD)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
    stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        starts,
        stops,
        sorted(matched_ids - {None}),
    )


@pytest.mark.parametrize("window", [3, 10])
def test_contamination_matches_brute_force(spark, window):
    rng = Random(window)

    def generate_binary_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B,"], k=num_words))

    items = [
        (n, generate_binary_text(size))
        for n, size in enumerate([4, 5, 6, 9, 10, 11, 30, 30])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "word"),
        (22, "34-56"),
        (None, "again again"),
    ]
    items += [
        items[-4],
        items[6],
        (23, items[6][1]),
        (24, generate_text(2, 80)[90:260]),
        (25, "École"),
    ]
    rows = [*EDGE_CASE_ROWS, *((100 + n, generate_binary_text(n)) for n in range(60))]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(documents(spark, rows), benchmark_df, window)
    columns = "doc_id", "n_words", "n_hit", "spans.start", "spans.stop", "item_ids"
    assert_same_rows(
        collect_rows(result_df, *columns),
        [brute_force_contamination(*row, items, window) for row in rows],
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    passage = "one two three four five six seven eight nine ten"
    clean_rows = [
        (1, "Two three four five six seven eight nine ten."),
        (None, None),
        (2, "x"),
        (2, "x"),
    ]
    docs = documents(
        spark, [*clean_rows, (1, passage.upper()), (None, passage.replace(" ", ",\n"))]
    )
    result_df = drop_contaminated(
        docs, spark.createDataFrame([("q", passage)], ["item_id", "text"])
    )
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(collect_rows(result_df, "doc_id", "text"), clean_rows)


def test_empty_benchmark_produces_no_matches(spark):
    empty_benchmark_df = spark.createDataFrame([], "item_id long, text string")
    result_df = find_contamination(documents(spark, [(1, "a b")]), empty_benchmark_df)
    assert collect_rows(result_df) == [(1, 2, 0, [], [])]
