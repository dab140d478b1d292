"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much content.

All checks are per-row SQL expressions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from weekahead.llm.rows import unpack_rows, pack_row_without_text
from weekahead.llm.words import WORD_PATTERN

# Patterns for markup and decorative symbols, sentence-ending punctuation, and menu item separators.
SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(\s|$)|[。！？।؟]"""
SEPARATOR = r"\s[|»›>•·/](?=\s)"
# Standalone link or button labels, and the characters allowed around them: anything but Unicode letters and digits.
DECORATION = r"[^\p{L}\p{N}]*+"
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "back to top",
    "read more",
    "share",
    "print",
    "about us",
    "contact us",
    "skip to content",
    "skip to main content",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE = (
    "all rights reserved",
    "copyright (c)",
    "copyright ©",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "privacy policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "cookie policy",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line fails the *navigation* rule if it is a menu item, or has two or more separators and fewer than
    ``words_per_separator`` words per separator. It fails the *boilerplate* rule if it contains a boilerplate phrase and
    has at most ``notice_words`` words. It fails the *punctuation* rule if it has no sentence-ending punctuation, or
    fewer than ``words_per_noise`` words per symbol or run of exclamation and question marks.
    """

    words_per_separator: int = 5
    notice_words: int = 40
    words_per_noise: int = 3
    most_lost_percent: int = 50
    fewest_words: int = 20
    repeat_window: int = 8
    most_repeated_percent: int = 30


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, full-text metrics, the cleaned text and the filter result for each row, regardless of id.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and symbols.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram that occurs at least twice in the text.
    - ``base_failed``: the text has too few words, or too many repeated words.
    - ``kept``: ``base_failed`` is false, and failed lines make up at most the allowed share of ``word_chars``.
    - ``n_failed_lines``, ``lost_chars``, ``failed_rules``: the failed lines' count, ``word_chars`` and violated rules.
    - ``clean_text``: the remaining lines, including blank ones.

    Null text is treated as empty: all counts are 0 and it is rejected. Duplicate rows are preserved, and empty input
    gives empty output. Even very long text is evaluated in full, which needs memory for roughly a dozen copies of it.
    """
    return docs.select(
        "doc_id", inline(array(_evaluate_text(coalesce("text", lit("")), rules)))
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their columns and the cleaned ``text``."""
    evaluation = explode(array(_evaluate_text(coalesce("text", lit("")), rules))).alias(
        "verdict"
    )
    return unpack_rows(
        docs.select(pack_row_without_text(), evaluation).filter("verdict.kept"),
        "verdict.clean_text",
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. A Column held in a variable is re-evaluated per array element."""
    return transform(array(value), func)[0]


def _array_sum(items: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + func(item))


def _evaluate_text(text: Column, rules: QualityRules) -> Column:
    def compute_metrics(lines: Column) -> Column:
        nonblank_lines = F.filter(lines, lambda line: line.chars > 0)["text"]
        failed_lines = F.filter(lines, lambda line: line.broken_rule.isNotNull())
        n_repeat_words = _let(
            flatten(lines.words),
            lambda words: _count_repeated_words(words, rules.repeat_window),
        )
        return struct(
            _array_sum(lines, lambda line: size(line.words)).alias("n_words"),
            _array_sum(lines, lambda line: line.chars).alias("word_chars"),
            _array_sum(lines, lambda line: line.symbols).alias("n_symbols"),
            (size(nonblank_lines) - size(array_distinct(nonblank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            size(failed_lines).cast("long").alias("n_failed_lines"),
            _array_sum(failed_lines, lambda line: line.chars).alias("lost_chars"),
            sort_array(array_distinct(failed_lines["broken_rule"])).alias(
                "failed_rules"
            ),
            array_join(
                F.filter(lines, lambda line: line.broken_rule.isNull())["text"], "\n"
            ).alias("clean_text"),
        )

    def apply_document_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.most_repeated_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.fewest_words) | is_repetitive
        passed = ~base_failed & (
            100 * metrics.lost_chars <= rules.most_lost_percent * metrics.word_chars
        )
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *(metrics[name].alias(name) for name in metric_names),
            base_failed.alias("base_failed"),
            passed.alias("kept"),
            *(
                metrics[name].alias(name)
                for name in (
                    "n_failed_lines",
                    "lost_chars",
                    "failed_rules",
                    "clean_text",
                )
            ),
        )

    return _let(
        _let(
            transform(split(text, "\n"), lambda line: _evaluate_line(line, rules)),
            compute_metrics,
        ),
        apply_document_rules,
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)).cast("long")

    def apply_line_rules(features: Column) -> Column:
        n_words = size(features.words)
        min_spacing = rules.words_per_separator
        is_menu = _let(
            count_matches(SEPARATOR),
            lambda n_seps: (n_seps >= 2) & (n_words - n_seps < min_spacing * n_seps),
        )
        is_boilerplate = (n_words <= rules.notice_words) & line.rlike(
            _build_phrase_pattern(BOILERPLATE)
        )
        is_noisy = n_words < rules.words_per_noise * (
            features.symbols + count_matches("[!?]{2,}")
        )
        broken_rule = (
            when(n_words == 0, None)
            .when(
                is_menu
                | line.rlike(
                    f"^{DECORATION}{_build_phrase_pattern(MENU_ITEMS)}{DECORATION}$"
                ),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy | ~line.rlike(SENTENCE_END), "punctuation")
        )
        return struct(
            line.alias("text"),
            features.words.alias("words"),
            length(concat_ws("", features.words)).alias("chars"),
            features.symbols.alias("symbols"),
            broken_rule.alias("broken_rule"),
        )

    line_features = struct(
        regexp_extract_all(line, lit(WORD_PATTERN), 0).alias("words"),
        count_matches(SYMBOL).alias("symbols"),
    )
    return _let(line_features, apply_line_rules)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?iu:" + "|".join(rf"\Q{phrase}\E" for phrase in phrases) + ")"


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped when all n-gram hashes are distinct."""

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(ngram_size)),
        )
        return _array_sum(gaps, lambda gap: gap)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, index - 1).words) | (
                ngram.words == get(sorted_ngrams, index + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("words"),
            start.alias("start"),
        )

    n_ngrams = size(words) - ngram_size + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )
    exact_count = _let(
        _let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return when(
        (n_ngrams > 1) & (size(array_distinct(hashes)) < n_ngrams), exact_count
    ).otherwise(0)
