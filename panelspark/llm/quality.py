"""Rule-based quality filters: remove failing lines, then reject documents that lose too much."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    exists,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from panelspark.llm.expressions import (
    SENTENCE_END_PATTERN,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    array_sum,
    bind_once,
    indices,
    null_to_empty,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
RULE_NAMES = ("navigation", "boilerplate", "punctuation")

# Separators between menu or breadcrumb items.
_MENU_SEPARATOR = "[|›→•·>]"
# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases typical of site-wide notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters.

    A line is *navigation* if it matches one of the labels, or has three or more delimited items
    averaging at most ``menu_item_chars`` characters. It is *boilerplate* if it contains one of the
    phrases and is at most ``notice_chars`` long. It fails the *punctuation* rule if no sentence ends
    in its second half, or if symbols and doubled ``!`` or ``?`` occur three or more times and make
    up more than ``max_noise_share`` of the line.
    """

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    menu_item_chars: int = 25
    notice_chars: int = 300
    max_noise_share: float = 0.08
    max_lost_share: float = 0.3
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def _is_navigation(line: Column, length: Column, rules: QualityRules) -> Column:
    label_pattern = "|".join(map(re.escape, rules.navigation_labels)) or "(?!)"
    n_items = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_label = (length <= 2 * rules.menu_item_chars) & line.rlike(
        rf"(?iU)^\W*(?:{label_pattern})\W*$"
    )
    return is_label | (n_items >= greatest(length / rules.menu_item_chars, lit(3)))


def _is_boilerplate(line: Column, length: Column, rules: QualityRules) -> Column:
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    has_phrase = bind_once(
        F.lower(line), lambda lower: exists(phrases, lambda item: lower.contains(item))
    )
    return (length <= rules.notice_chars) & has_phrase


def _is_badly_punctuated(line: Column, length: Column, rules: QualityRules) -> Column:
    second_half = substr(line, shiftright(length, 1) + 1)
    is_terminated = second_half.rlike(
        f"{SENTENCE_END_PATTERN}(?:{WHITESPACE_PATTERN}|$)"
    ) | line.endswith(":")
    noise_count = regexp_count(line, lit(f"{SYMBOL_PATTERN}|[!?][!?]"))
    return ~is_terminated | (
        noise_count > greatest(length * rules.max_noise_share, lit(2))
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of ``text``, ``length`` (0 if blank) and the first rule the line ``fails``."""
    checks = [_is_navigation, _is_boilerplate, _is_badly_punctuated]
    trimmed = trim(line)

    def apply_checks(length: Column) -> Column:
        failures = [
            when(check(trimmed, length, rules), name)
            for name, check in zip(RULE_NAMES, checks, strict=True)
        ]
        failed_rule = when(length > 0, coalesce(*failures))
        return struct(
            line.alias("text"), length.alias("length"), failed_rule.alias("fails")
        )

    return bind_once(
        when(line.rlike(WORD_PATTERN), F.length(trimmed)).otherwise(0), apply_checks
    )


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add ``clean_text`` with failing lines removed, along with removal metrics.

    The metrics are ``lost_share``, the fraction of line characters removed, and ``n_<rule>_lines``
    for each rule. Blank lines are preserved, so text with no failing lines is unchanged. Null text
    is treated as empty.
    """

    def remove_failed_lines(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line.fails.isNull())
        failed = F.filter(lines, lambda line: line.fails.isNotNull())
        removed_ratio = try_divide(array_sum(failed.length), array_sum(lines.length))
        counts = [
            size(lines) - size(array_remove(lines.fails, name)) for name in RULE_NAMES
        ]
        return struct(
            array_join(passed.text, "\n").alias("clean_text"),
            coalesce(removed_ratio, lit(0.0)).alias("lost_share"),
            *(
                n.alias(f"n_{name}_lines")
                for name, n in zip(RULE_NAMES, counts, strict=True)
            ),
        )

    evaluated = transform(
        split(null_to_empty(text_col), "\n"), lambda line: _evaluate_line(line, rules)
    )
    return with_struct_fields(docs, bind_once(evaluated, remove_failed_lines))


def _count_repeated_words(tokens: Column, width: int) -> Column:
    """Count the words covered by any n-gram of ``width`` words that occurs more than once.

    N-grams are compared by 64-bit hash, and are sorted only for texts that contain a duplicate.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.hash.isin(get(ngrams, i - 1).hash, get(ngrams, i + 1).hash)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(width))

        return array_sum(transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        n_repeated = bind_once(
            bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    starts = indices(size(tokens) - width + 1)
    hashes = transform(
        starts, lambda i: xxhash64(*(tokens[i + k] for k in range(width)))
    )
    return bind_once(hashes, count_from_hashes)


def with_text_counts(
    docs: DataFrame, repeat_window: int = 5, text_col: str = "text"
) -> DataFrame:
    """Add counts computed over the full text, all 0 for null text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by any occurrence of a repeated n-gram of ``repeat_window`` words).
    """
    lines = F.filter(
        split(null_to_empty(text_col), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(array_join(tokens, "")),
            "n_symbols": regexp_count(null_to_empty(text_col), lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(tokens, repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, bind_once(words(text_col), compute_counts))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add the columns from :func:`with_text_counts` and :func:`clean_lines`, plus two flags.

    ``base_failed`` is true if the original text is too short or too repetitive, which includes null
    and empty text. ``kept`` is true for the remaining rows if line removal drops at most
    ``max_lost_share`` of the text. Rows are evaluated independently, regardless of length, so there
    is no shuffle, duplicate rows get identical flags and empty input yields empty output.
    """
    metrics_df = clean_lines(
        with_text_counts(docs, rules.repeat_window, text_col), rules, text_col
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": is_kept})
