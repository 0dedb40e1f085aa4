"""Rule-based quality filtering: remove lines that fail a rule, then evaluate each document.

All logic uses built-in row-level expressions, so there are no shuffles or Python UDFs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tables import (
    WORD_PATTERN,
    unnest_columns,
    text_or_empty,
    nest_columns,
)

# Lowercase phrases from notices and site boilerplate. Matched only in short lines.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

# Lowercase link and button labels. Matched only against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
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

_SYMBOL = "[#*$%&|<>]"
_NOISE = "[#*$%&|<>!?=~^{}]"
_MENU_SEPARATOR = " [|>»›·•] "
_SENTENCE_END = r"""[.!?…؟।]["')\]»”’]*(\s|$)|[。！？]"""
_SHORT_LINE_LENGTH = 200

_RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "n_removed_lines",
    "lost_share",
    "broken_rules",
    "clean_text",
)


def evaluate_quality(
    docs: DataFrame,
    max_lost_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    boilerplate: Sequence[str] = BOILERPLATE_PHRASES,
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and the ``kept`` flag to each document.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a trigram that occurs more than once). ``base_failed`` flags texts
    with fewer than ``min_words`` words or more than ``max_repeat_percent`` percent repeated words.

    ``clean_text`` omits the ``n_removed_lines`` lines flagged by ``first_failed_rule``, and
    ``broken_rules`` lists the rules they failed. A document is kept unless ``base_failed`` is true
    or ``lost_share``, the fraction of characters removed, exceeds ``max_lost_share``. Values exactly
    at a threshold pass.

    Rows are evaluated independently, so ids may be null or duplicated. Null or empty text gets 0
    for all metrics and is not kept. Runtime is O(n log n) for a text of n words.
    """
    tokenized = nest_columns(docs, text=text_or_empty()).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.split("text", "\n"),
        }
    )
    annotated = tokenized.withColumns(
        {
            "triples": _sorted_trigrams(F.col("words")),
            "worded_lines": F.filter("lines", lambda line: line.rlike(WORD_PATTERN)),
            "faults": F.transform(
                "lines", lambda line: first_failed_rule(line, boilerplate)
            ),
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
        }
    )
    valid_lines = F.zip_with(
        "lines", "faults", lambda line, failed_rule: F.when(failed_rule.isNull(), line)
    )
    n_dup_lines = F.size("worded_lines") - F.size(F.array_distinct("worded_lines"))
    metrics = F.struct(
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        _count_repeated_words(F.col("triples")).cast("long").alias("n_repeat_words"),
        F.array_compact("faults").alias("broken"),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )
    # Use a generator to block predicate pushdown, which would recompute these expressions.
    with_metrics = annotated.select(
        "row", "text", "n_words", "word_chars", F.inline(F.array(metrics))
    )

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = is_repetitive | (F.col("n_words") < min_words)
    n_removed_chars = F.length("text") - F.length("clean_text")
    lost_share = F.zeroifnull(F.try_divide(n_removed_chars, F.length("text")))
    evaluated = with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": F.when(base_failed, False).otherwise(lost_share <= max_lost_share),
            "n_removed_lines": F.size("broken").cast("long"),
            "lost_share": lost_share,
            "broken_rules": F.sort_array(F.array_distinct("broken")),
        }
    )
    return unnest_columns(evaluated, *_RESULT_COLUMNS)


def clean_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality`` with these options, with ``text`` cleaned."""
    valid_docs = evaluate_quality(
        nest_columns(docs, text=F.col("text")), **options
    ).filter("kept")
    return unnest_columns(
        valid_docs.select("row", F.col("clean_text").alias("text")), "text"
    )


def first_failed_rule(
    line: Column, boilerplate: Sequence[str] = BOILERPLATE_PHRASES
) -> Column:
    """Return the name of the first rule a line fails, or null if the line is valid or blank.

    - ``navigation``: a link label, or three or more short items delimited by menu separators;
    - ``boilerplate``: a short line containing a boilerplate phrase;
    - ``symbols``: at least four non-prose symbols, making up more than 10% of the characters;
    - ``shouting``: ten or more uppercase letters and no lowercase letters;
    - ``punctuation``: no sentence-ending punctuation.
    """
    length = F.length(line)
    is_short = F.octet_length(line) <= _SHORT_LINE_LENGTH
    n_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
    label = F.btrim(F.lower(line), F.lit(" \t\r.!:…>»›"))
    boilerplate_pattern = "|".join(map(re.escape, boilerplate)) or "(?!)"
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_short & label.isin(*NAVIGATION_LABELS), "navigation")
        .when((n_separators >= 2) & (length <= 30 * (n_separators + 1)), "navigation")
        .when(is_short & F.lower(line).rlike(boilerplate_pattern), "boilerplate")
        .when(
            F.regexp_count(line, F.lit(_NOISE)) > F.greatest(length / 10, F.lit(3)),
            "symbols",
        )
        .when(
            ~line.rlike(r"\p{Ll}") & (F.regexp_count(line, F.lit(r"\p{Lu}")) >= 10),
            "shouting",
        )
        .when(~line.rlike(_SENTENCE_END), "punctuation")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = (
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    )
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("at")
    return F.sort_array(F.arrays_zip(*shifted, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the word positions covered by duplicates in a sorted trigram array."""

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = (
            (left.word3 == right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )
        return F.when(
            is_duplicate,
            F.array(*(trigram.at + k for trigram in (left, right) for k in range(3))),
        )

    positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_duplicate_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))
