"""Tests for line rules and document quality metrics. Spam and boilerplate samples are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quotelake.llm.quality_rules import (
    first_failed_rule,
    clean_documents,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
)

LINES = {
    "A plain sentence.": None,
    'They said: "Stop!" and left': None,
    "这是一个句子。还有": None,
    "Really?!": None,
    " \t": None,
    "Home | Products | About us.": "navigation",
    "  Read more… ": "navigation",
    "This site uses cookies.": "boilerplate",
    f"{prose(1)} It has a privacy policy.": None,
    "Buy$$$ now### cheap***.": "symbols",
    "ALL OF THIS IS LOUD.": "shouting",
    "a heading or version 1.2": "punctuation",
}


def compute_expected_metrics(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_each_line_rule(spark):
    result_df = make_documents(spark, list(LINES)).withColumn(
        "rule", first_failed_rule(F.col("text"))
    )
    assert column(collect_sorted_rows(result_df), "rule") == list(LINES.values())


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#é  \n\t", k=length)) for length in range(0, 400, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        prose(1, 60_000),
        "again\n" * 60_000,
    ]
    rows = collect_sorted_rows(
        evaluate_quality(
            with_conflicting_columns(make_documents(spark, texts)).repartition(2)
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert compute_expected_metrics(text).items() <= row.items()
    assert_conflicting_columns_preserved(rows)


def test_removes_failing_lines_then_drops_documents_with_too_little_text_left(spark):
    body = prose(1, 50)
    texts = [
        (1, f"Menu\n{body}\n\nAll rights reserved."),
        (2, f"{body}\n{'x' * (len(body) - 1)}"),
        (3, f"{body}\n{'x' * len(body)}"),
        (4, prose(1, 49)),
        (5, None),
        (None, body),
        (None, body),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "kept", F.lit("mine")
    )
    rows = collect_sorted_rows(clean_documents(docs))
    assert column(rows, "doc_id") == [1, 2, None, None]
    assert column(rows, "text") == [f"{body}\n", body, body, body]
    assert list(rows[0]) == docs.columns and rows[0]["kept"] == "mine"
    assert not clean_documents(make_documents(spark, [])).collect()


def test_physical_plan_has_one_array_sort_and_no_python_udf_or_shuffle(spark, capsys):
    clean_documents(spark.range(9).selectExpr("string(id) AS text")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("sort_array(arrays_zip") == 1
