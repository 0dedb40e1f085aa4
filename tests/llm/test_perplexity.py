"""Tests for Kneser-Ney perplexity against a recursive reference, and held-out quality filtering."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.llm.kneser_ney import FALLBACK_DISCOUNTS
from quotelake.llm.perplexity import (
    keep_by_quantile,
    score_documents,
    train_model,
    trusted_documents,
)
from quotelake.sources.tables import read_as_stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    collect_sorted_rows,
    with_conflicting_columns,
)


def ngrams(text, order):
    tokens = ["begin"] * (order - 1) + (text or "").encode().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for context_length in reversed(range(order)):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[context_length] = Counter(counts.values()), [
                0,
                *FALLBACK_DISCOUNTS,
            ]
            if all(n[k] for k in (1, 2, 3, 4)):
                base_discount = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    k - (k + 1) * base_discount * n[k + 1] / n[k] for k in (1, 2, 3)
                ]
                self.discounts[context_length] = [
                    0,
                    *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
                ]
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, context, word):
        backoff_prob = (
            self.chance(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        count = counts.get(word, 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        counts = Counter(ngrams(text, self.order))
        log_prob = sum(
            n * math.log(self.chance(ngram[:-1], ngram[-1]))
            for ngram, n in counts.items()
        )
        return math.exp(-log_prob / counts.total())


def generate_skewed_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(n_words))


def make_english_documents(spark, texts):
    return with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "lang", F.lit("en")
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexity_matches_reference_model(spark, order):
    train_texts = [None, "w1", *(generate_skewed_text(seed, 80) for seed in range(40))]
    reference = ReferenceNgramModel(train_texts, order)
    vocab = [*reference.followers[()], "unknown"]
    assert sum(
        reference.chance((b"w1",) * (order - 1), word) for word in vocab
    ) == pytest.approx(1)
    assert reference.discounts[order - 1][1:] != list(FALLBACK_DISCOUNTS)

    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[:9],
        *(generate_skewed_text(seed, 50) for seed in range(50, 60)),
    ]
    rows = [
        *enumerate(texts),
        (90, generate_skewed_text(90, 20_000)),
        (91, "w1 w2"),
        (91, "w1 w2"),
    ]
    model = train_model(make_documents(spark, train_texts), order, shard_ngrams=500)
    scores = collect_sorted_rows(
        score_documents(
            make_english_documents(spark, [*rows, (None, "w1")]), model, task_bytes=2000
        )
    )
    expected = [pytest.approx(reference.perplexity(text), rel=1e-6) for _, text in rows]
    assert column(scores, "perplexity") == [*expected, None]


@pytest.mark.parametrize(("order", "ranked_words"), [(1, 5), (2, 0), (3, 5)])
def test_scores_are_independent_of_ranked_words_and_pass_count(
    spark, tmp_path, monkeypatch, order, ranked_words
):
    monkeypatch.setattr("quotelake.llm.kneser_ney.SHARD_RECORDS", 20)
    train_texts = [generate_skewed_text(seed, 80) for seed in range(40)]
    texts = [
        None,
        *train_texts[:5],
        *(generate_skewed_text(seed, 200) for seed in range(50, 60)),
        "w1 w2 " * 3000,
    ]
    rows = [(i // 2 - 3, text) for i, text in enumerate(texts)]
    model = train_model(
        make_documents(spark, train_texts).repartition(4), order, 500, ranked_words
    )
    model.write.parquet(f"{tmp_path}/model")
    loaded_model = spark.read.parquet(f"{tmp_path}/model").repartition(5)
    single_pass, multi_pass = (
        sorted(
            score_documents(
                make_english_documents(spark, rows), loaded_model, 5000, passes
            ).collect()
        )
        for passes in (1, 3)
    )
    reference = ReferenceNgramModel(train_texts, order)
    expected = sorted((doc_id, reference.perplexity(text)) for doc_id, text in rows)
    assert single_pass == multi_pass
    assert [row.perplexity for row in single_pass] == pytest.approx(
        [p for _, p in expected], rel=1e-6
    )


def test_stored_model_uses_under_four_bytes_per_ngram(spark):
    rng = random.Random(0)
    vocab = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(vocab, k=1000)) for _ in range(300)]
    distinct_ngrams = {
        ngram[i:] for text in texts for ngram in ngrams(text, 3) for i in range(3)
    }
    model = train_model(make_documents(spark, texts), shard_ngrams=50_000)
    model_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in model.inputFiles()
    )
    assert 0 < model_bytes < 4 * len(distinct_ngrams)
    expected = ReferenceNgramModel(texts, 3).perplexity(texts[0])
    scores = collect_sorted_rows(
        score_documents(make_english_documents(spark, texts[:1]), model)
    )
    assert column(scores, "perplexity") == pytest.approx([expected], rel=1e-6)


def test_quantile_threshold_is_per_language_and_keeps_ties(spark):
    scores = {
        "en": [1, 2, 3, 4, None],
        "de": [50, 50, 50, 60],
        None: [7, 8],
        "fr": [None],
    }
    rows = [
        {"lang": lang, "perplexity": value}
        for lang, values in scores.items()
        for value in values
    ]
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    )
    results = collect_sorted_rows(keep_by_quantile(spark.createDataFrame(table), 0.5))
    assert column(results, "threshold") == [2] * 5 + [50] * 4 + [7] * 2 + [None]
    assert [row["perplexity"] for row in results if row["kept"]] == [
        1,
        2,
        50,
        50,
        50,
        7,
    ]


def test_separates_held_out_documents_by_quality(spark, medium_tables):
    docs, labels = (
        read_as_stored(spark, medium_tables, name) for name in ("documents", "labels")
    )
    train_df = trusted_documents(docs, labels, max_docs=150)
    scored_df = keep_by_quantile(score_documents(docs, train_model(train_df)))
    held_out_df = scored_df.join(labels, "doc_id").join(train_df, "doc_id", "left_anti")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert train_df.count() == 150
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.35


def test_trains_on_all_trusted_documents(spark):
    docs = make_documents(spark, [f"w{i}" for i in range(1204)])
    label_values = [*[(1, 0)] * 1200, (1, None), (1, 1), (0, 0)]
    rows = [(doc_id, *values) for doc_id, values in enumerate(label_values)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    train_df = trusted_documents(docs, labels)
    assert column(collect_sorted_rows(train_df), "doc_id") == list(range(1201))

    scores = collect_sorted_rows(
        score_documents(docs.withColumn("lang", F.lit("en")), train_model(train_df))
    )
    reference = ReferenceNgramModel([f"w{i}" for i in range(1201)], 3)
    expected = [reference.perplexity("w0")] * 1201 + [
        reference.perplexity("unseen")
    ] * 3
    assert column(scores, "perplexity") == pytest.approx(expected, rel=1e-6)


def test_empty_tables(spark):
    model = train_model(make_documents(spark, []))
    assert column(
        collect_sorted_rows(
            score_documents(make_english_documents(spark, ["a b"]), model)
        ),
        "perplexity",
    ) == [1]
    assert not keep_by_quantile(
        score_documents(make_english_documents(spark, []), model)
    ).collect()


def test_empty_shards_do_not_affect_scores(spark):
    train_texts = ["a b"] * 20
    texts = ["", "b a a b b", "a b"]
    model = train_model(make_documents(spark, train_texts), shard_ngrams=1)
    reference = ReferenceNgramModel(train_texts, 3)
    actual = column(
        collect_sorted_rows(
            score_documents(make_english_documents(spark, texts), model)
        ),
        "perplexity",
    )
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )
