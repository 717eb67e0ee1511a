"""Line-first cleaning: remove the lines that are not prose, then reject documents that lose too much.

Everything is a built-in expression on the document's own row, so nothing is shuffled.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import WORD_PATTERN, split_words, text_or_empty

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?…。！？؟।]"
MENU_SEPARATOR_PATTERN = r"[|›·•]| [>/»] "
REPEAT_WINDOW = 5

# Lines that are navigation when they say nothing else.
MENU_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that make a short line a site's notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE_RESULT_COLUMNS = (
    *(f"n_{rule}_lines" for rule in LINE_RULES),
    "lost_share",
    "clean_text",
)


@dataclass(frozen=True)
class QualityRules:
    """When a line is removed, and when a document is rejected.

    A line fails the first of these that applies. A line without words never fails.

    - navigation: it is a menu label, or has three or more separated items of ``max_item_chars`` on average.
    - boilerplate: it has a boilerplate phrase and at most ``max_notice_chars``.
    - punctuation: over ``max_open_share`` of it follows its last sentence mark, or over
      ``max_symbol_share`` of it is symbols.

    A document fails the base check with fewer than ``min_words``, or with over ``max_repeat_percent`` of its
    words in repeated windows. Otherwise it is kept unless failed lines hold over ``max_lost_share`` of it.
    """

    menu_labels: tuple[str, ...] = MENU_LABELS
    max_item_chars: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_open_share: float = 0.5
    max_symbol_share: float = 0.1
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.4


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``MEASURES`` of the whole text, ``LINE_RESULTS``, ``base_failed`` and ``kept`` to every row.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words in five-word windows that occur twice or more. A null or empty text
    measures 0 throughout and is rejected, and a long one is judged whole. Repeated rows are judged alike, each on
    its own. Input columns with the names of these results are replaced, and no rows give no rows.
    """
    text = text_or_empty()
    # A generator is evaluated once per row, however many columns and filters use its fields.
    measured = docs.drop(*METRIC_COLUMNS, *LINE_RESULT_COLUMNS).select(
        "*", F.inline(F.array(_compute_text_metrics(text)))
    )
    cleaned = measured.select("*", F.inline(F.array(_apply_line_rules(text, rules))))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": kept})


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The kept rows with their own columns, without their failed lines. An ``n_chars`` is counted anew."""
    kept = evaluate_documents(
        docs.select("text", F.struct("*").alias("row")), rules
    ).filter("kept")
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("clean_text").cast("long"))
    return kept.select(row.alias("row")).select("row.*")


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, and not again for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _compute_text_metrics(text: Column) -> Column:
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def of_words(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            _bind_once(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return _bind_once(split_words(text), of_words)


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours. Texts whose windows all hash apart need no sort."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)

    def words_from(start: Column) -> list[Column]:
        return [F.get(words, start + n) for n in range(REPEAT_WINDOW)]

    def window_at(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *words_from(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        gains = F.transform(
            repeats,
            lambda start, i: F.least(
                F.get(repeats, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    hashes = F.transform(starts, lambda start: F.xxhash64(*words_from(start)))
    repeats = _bind_once(F.sort_array(F.transform(starts, window_at)), repeated_starts)
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(_bind_once(repeats, covered))
    )


def _apply_line_rules(text: Column, rules: QualityRules) -> Column:
    def judge(line: Column) -> Column:
        return F.struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("rule")
        )

    def summarize(lines: Column) -> Column:
        def failing(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))

        lost = F.concat_ws(
            "", F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
        )
        values = (
            *(F.size(failing(rule)).cast("long") for rule in LINE_RULES),
            F.length(lost) / F.greatest(F.length(text) - F.size(lines) + 1, F.lit(1)),
            F.concat_ws("\n", failing(None)["text"]),
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(LINE_RESULT_COLUMNS, values))
        )

    return _bind_once(F.transform(F.split(text, "\n"), judge), summarize)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The name of the first rule that a line fails, or null."""
    n_items = F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1
    n_symbols = F.regexp_count(line, F.lit(SYMBOL_PATTERN))
    in_sentences = F.length(F.regexp_extract(line, f"(?s)^.*{SENTENCE_END_PATTERN}", 0))
    is_label = line.rlike(rf"(?iU)^\W*+{_build_phrase_regex(rules.menu_labels)}\W*+$")
    has_phrase = F.lower(line).rlike(
        rf"\b{_build_phrase_regex(rules.boilerplate_phrases)}\b"
    )

    def of_length(length: Column) -> Column:
        is_menu = (n_items >= 3) & (length / n_items <= rules.max_item_chars)
        is_open = length - in_sentences > rules.max_open_share * length
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None))
            .when(is_menu | is_label, "navigation")
            .when((length <= rules.max_notice_chars) & has_phrase, "boilerplate")
            .when(
                is_open | (n_symbols > rules.max_symbol_share * length), "punctuation"
            )
        )

    return _bind_once(F.length(line), of_length)


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    """A pattern for any of the phrases in lower case. Without phrases it never matches."""
    return f"(?:{'|'.join(re.escape(phrase.lower()) for phrase in phrases) or '(?!)'})"
