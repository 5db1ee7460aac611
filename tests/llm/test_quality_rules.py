"""Test line- and document-level quality rules against a pure-Python reference."""

from __future__ import annotations

import re
from collections import Counter

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tunemill.llm import queries
from tunemill.llm.quality_rules import assess_quality, clean_documents

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Synthetic lines mapped to the rule they violate, or None if they pass.
LINE_CASES = {
    "A plain sentence.": None,
    '"Is it quoted?" she asked': None,
    "これは文です。": None,
    "": None,
    "No sentence ends here": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "Home | News | Sport | Contact us.": "navigation",
    "» Read more...": "navigation",
    "Copyright 2024 Example. All Rights Reserved.": "boilerplate",
    "The judge read out the privacy policy, "
    + "and then went on " * 9
    + "until noon.": None,
}


def counted(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{n}." for n in range(count))


def test_metrics_match_brute_force_on_edge_cases_and_thresholds(spark):
    texts = ["a a a", "a a a a", "a b c A b c", "x\nx\r\nx\n \n \nx <#>"]
    texts += [
        make_numbered_words(49),
        make_numbered_words(50),
        *(f"{make_numbered_words(25)} {'a ' * n}" for n in (25, 26)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = assess_quality(documents(spark, rows))
    assert_same_rows(
        collect_rows(result_df, *METRIC_COLUMNS), [counted(*row) for row in rows]
    )
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_sample_metrics_are_exact_and_only_low_quality_documents_are_rejected(
    spark, small_dir, capsys
):
    result_df = queries.quality_verdicts(spark, small_dir)
    expected = [
        counted(*row)
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(collect_rows(result_df, *METRIC_COLUMNS), expected)
    kept_by_doc = dict(
        collect_rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = read_table_rows(small_dir, "labels", "doc_id", "quality")
    assert all(
        kept_by_doc[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in kept_by_doc
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_flags_and_removes_lines_that_violate_rules(spark):
    rows = [*enumerate(LINE_CASES), (99, "\n".join(LINE_CASES))]
    *single_line_rows, multiline_row = sorted(
        collect_rows(
            assess_quality(documents(spark, rows)),
            "doc_id",
            "broken_rules",
            "clean_text",
        )
    )
    assert [row[1] for row in single_line_rows] == [
        [rule] if rule else [] for rule in LINE_CASES.values()
    ]
    assert multiline_row[2] == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )


def test_drops_documents_with_over_thirty_percent_of_text_removed(spark):
    body = generate_text(5, 200).replace("\n", " ")[:699] + "."
    rows = [
        (removed_chars, f"{body}\n{'x' * removed_chars}", 0)
        for removed_chars in (300, 301)
    ] + [(1, None, None)]
    docs = documents(spark, rows, ", n_chars long")
    cleaned_df = clean_documents(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_rows(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (300, body, 700, "extra")
    ]
