"""Line-level quality filtering: drop lines that fail a rule, then documents that lost too much text.

All rules are built-in, row-level expressions, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.columns import array_sum, let, sanitize_text

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Sentence-ending punctuation at the end of a word, or a terminator that needs no trailing space.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
REPEATED_PUNCTUATION = r"[!?#*$%&@^~=+]{2,}"
MENU_SEPARATOR = r"[|»›>·•](?<=\s.)(?=\s|$)"

# Lines that consist of one of these are links or buttons.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:read|see|show|learn) more",
    "(?:next|previous)(?: page| post| article)?",
    "back to top",
    "skip to (?:main )?content",
    "click here",
    "share(?: this)?",
)

# Short lines that contain one of these are legal or technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "©",
    r"copyright (?:\(c\)|\d{4})",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of (?:use|service)",
    "cookie policy",
    "uses? (?:of )?cookies",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line is *boilerplate* if it contains a listed phrase and has at most ``notice_chars``
    characters. It is *navigation* if it matches a listed label, or has two or more separators and
    at least one per ``menu_item_chars`` characters. It fails the *punctuation* rule if it has no
    sentence terminator, or at least one run such as ``!!`` per ``chars_per_mark_run`` characters.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    notice_chars: int = 160
    menu_item_chars: int = 30
    chars_per_mark_run: int = 25
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def _first_failed_rule(line: Column, n_chars: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a line fails, or null if it passes or is blank."""

    def matches_any(phrases: tuple[str, ...], template: str) -> Column:
        pattern = template.format("|".join(phrases) or "(?!)")
        return (n_chars <= rules.notice_chars) & F.lower(line).rlike(pattern)

    n_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
    is_menu = n_separators >= F.greatest(F.lit(2), n_chars / rules.menu_item_chars)
    is_noisy = (
        F.regexp_count(line, F.lit(REPEATED_PUNCTUATION))
        >= n_chars / rules.chars_per_mark_run
    )
    return (
        F.when(~line.rlike(WORD), None)
        .when(matches_any(rules.boilerplate_phrases, "{}"), "boilerplate")
        .when(
            matches_any(rules.navigation_labels, r"^\P{{L}}*(?:{})\P{{L}}*$") | is_menu,
            "navigation",
        )
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, n_chars: Column) -> Column:
        rule = _first_failed_rule(line, n_chars, rules)
        return F.struct(line.alias("line"), n_chars.alias("chars"), rule.alias("rule"))

    return F.transform(
        F.split(text, "\n"),
        lambda line: let(F.length(line), lambda n_chars: evaluate_line(line, n_chars)),
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. The key must be the entries' primary sort key."""

    def filter_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (keys[i] == F.get(keys, i - 1))
            | (keys[i] == F.get(keys, i + 1)),
        )

    return let(
        F.sort_array(entries),
        lambda sorted_entries: let(
            F.transform(sorted_entries, key),
            lambda keys: filter_duplicates(sorted_entries, keys),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Integers sort much faster than strings, so only trigrams with equal hashes are compared as text.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    hashed_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda pos: F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos,
    )
    candidate_starts = F.transform(
        _find_duplicate_entries(hashed_trigrams, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_trigrams = F.transform(
        candidate_starts,
        lambda pos: F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at")
        ),
    )
    duplicate_starts = _find_duplicate_entries(
        candidate_trigrams, lambda entry: entry["words"]
    )["at"]
    positions = F.flatten(
        F.transform(duplicate_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


def _compute_metrics(text: Column, words: Column, lines: Column) -> Column:
    nonblank_lines = F.filter(lines["line"], lambda line: line.rlike(WORD))
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            nonblank_lines,
            lambda values: F.size(values) - F.size(F.array_distinct(values)),
        ),
        "n_repeat_words": _count_repeated_words(words),
        "line_chars": array_sum(lines, lambda line: line["chars"]),
        "lost_chars": array_sum(failed_lines, lambda line: line["chars"]),
    }
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array_distinct(failed_lines["rule"]).alias("broken_rules"),
        F.concat_ws("\n", passed_lines["line"]).alias("clean_text"),
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    def compute_text_metrics(text: Column) -> Column:
        return let(
            F.regexp_extract_all(text, F.lit(WORD), 0),
            lambda words: let(
                _evaluate_lines(text, rules),
                lambda lines: _compute_metrics(text, words, lines),
            ),
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    exceeds_loss_limit = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col(
        "line_chars"
    )
    # Emit the metrics from a generator so that filtering on them does not recompute them.
    return (
        docs.select(
            passthrough_col,
            F.inline(F.transform(F.array(sanitize_text()), compute_text_metrics)),
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & ~exceeds_loss_limit)
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return metrics, cleaned text and a pass flag for each row of ``docs`` (``doc_id``, ``text``).

    Input text columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` and ``base_failed`` (too short or too
    repetitive). Cleaning columns: ``line_chars``, ``lost_chars``, ``broken_rules`` and
    ``clean_text``. ``kept`` is true unless ``base_failed`` is set or cleaning removed too much text.

    Null text is treated as empty and rejected. Rows with null or duplicate ids are preserved.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return passing rows with all columns, cleaning ``text`` and updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast("long"))
    passed_docs = _apply_quality_rules(docs, F.struct("*").alias("row"), rules).filter(
        "kept"
    )
    return passed_docs.select(row.alias("row")).select("row.*")
