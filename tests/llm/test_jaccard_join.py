"""Tests for signatures, tiles, connected components and the Jaccard join, against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import set_tiles
from quotelake.llm.arrays import lengths_to_bounds
from quotelake.llm.components import component_roots
from quotelake.llm.hashing import word_hashes
from quotelake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from quotelake.llm.part_enum import signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    connected_components,
    make_documents,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
    generate_words,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_similar_pairs(texts):
    sets = [
        (i, shingle_set)
        for i, shingle_set in enumerate(map(shingles, texts))
        if shingle_set
    ]
    return {
        (a, b)
        for (a, x), (b, y) in combinations(sets, 2)
        if 4 * len(x & y) >= 3 * len(x | y)
    }


def apply_random_edits(words, seed, n_edits):
    edited = list(words)
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    for i, word in zip(positions, generate_words(seed, n_edits)):
        edited[i] = word
    return " ".join(edited)


@pytest.fixture(scope="module")
def texts():
    chain = generate_words("chain", 300)
    base = generate_words("base", 100)
    edge = generate_words("edge", 104)
    return [
        *EDGE_CASE_TEXTS * 2,
        "Two\tWORDS",
        "É b",
        "é b",
        *(" ".join(chain[i : i + 100]) for i in range(190, -1, -10)),
        *(apply_random_edits(base, seed, seed % 6) for seed in range(90)),
        *(" ".join(edge[:count]) for count in (104, 79, 60)),
        *(f"{prose('template', 50)} {prose(seed, seed)}" for seed in range(1, 40)),
    ]


@given(st.lists(st.text("ab\0é \n", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, bounds = word_hashes(pa.array(texts))
    words_by_text = [text.encode().split() for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, words_by_text))
    all_words = [word for words in words_by_text for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def signatures_by_set(sets, threshold, common_elements):
    signature_sets = [set() for _ in sets]
    for band in signatures(
        sets, threshold, pd.Series(np.arange(len(common_elements)), common_elements)
    ):
        for set_index, *signature in zip(*band):
            signature_sets[set_index].add(tuple(signature))
    return signature_sets


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 700), st.integers(1, 20), st.floats(0, 1), st.floats(0, 1))
def test_sets_at_threshold_share_a_signature(
    n_union, numerator, left_fraction, common_fraction
):
    threshold = Fraction(numerator, 20)
    rng = np.random.default_rng(n_union)
    union = rng.integers(0, 2**64, n_union, np.uint64)
    n_different = int(n_union * (1 - threshold))
    n_left = int(n_different * left_fraction)
    common_elements = union[rng.random(n_union) < common_fraction]
    sets = [union[n_left:], union[: n_union - n_different + n_left]]
    signatures_a, signatures_b = signatures_by_set(sets, threshold, common_elements)
    assert signatures_a & signatures_b


def test_sets_that_share_only_boilerplate_share_no_signature():
    rng = np.random.default_rng(1)
    boilerplate = rng.integers(0, 2**64, 60, np.uint64)
    sets = [
        np.append(boilerplate, rng.integers(0, 2**64, 140, np.uint64))
        for _ in range(500)
    ]
    signature_sets = signatures_by_set(sets, Fraction(3, 4), boilerplate)
    assert len(set().union(*signature_sets)) == sum(map(len, signature_sets))


def test_intersection_sizes_are_exact_for_rare_and_frequent_elements():
    rng = np.random.default_rng(2)
    membership = rng.random((60, 6000)) < rng.random(6000)
    counts = set_tiles.intersection_sizes(
        np.nonzero(membership)[1], lengths_to_bounds(membership.sum(axis=1))
    )
    assert (
        np.triu(counts, 1) == np.triu(membership.astype(int) @ membership.T, 1)
    ).all()


@pytest.mark.parametrize("block_size", [1024, 8])
def test_connected_components_match_brute_force(spark, texts, block_size):
    rows = collect_sorted_rows(
        near_duplicate_groups(make_documents(spark, texts), block_size=block_size)
    )
    expected = connected_components(range(len(texts)), brute_force_similar_pairs(texts))
    assert column(rows, "component_id") == list(expected.values())
    assert column(rows, "n_shingles") == [len(shingles(text)) for text in texts]


def test_similar_pairs_of_distinct_texts_match_brute_force(spark, texts):
    classes_df, edges_df = similar_pairs(make_documents(spark, texts), block_size=16)
    class_ids = column(collect_sorted_rows(classes_df), "class_id")
    expected = {
        tuple(sorted((class_ids[a], class_ids[b])))
        for a, b in brute_force_similar_pairs(texts)
    }
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        (a, b) for a, b in expected if a != b
    )


def test_comparisons_scale_linearly_for_large_near_duplicate_and_template_groups(
    spark, monkeypatch
):
    original_compare = set_tiles._compare
    tile_counts = []

    def compare_spy(tiles, *args, **kwargs):
        tile_counts.append(tiles.count())
        return original_compare(tiles, *args, **kwargs)

    monkeypatch.setattr(set_tiles, "_compare", compare_spy)
    texts = [
        apply_random_edits(generate_words("base", 150), seed, seed % 8)
        for seed in range(600)
    ]
    texts += [f"{prose('template', 100)} {prose(seed, 25)}" for seed in range(600)]
    rows = collect_sorted_rows(
        near_duplicate_groups(make_documents(spark, texts), block_size=10)
    )
    assert column(rows, "component_id") == list(
        connected_components(range(1200), brute_force_similar_pairs(texts)).values()
    )
    assert sum(tile_counts) < 8 * len(texts)


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = prose(1, 100_000)
    texts = [
        (1, long_text),
        (2, f"{long_text} more"),
        *[(3, "twice")] * 2,
        (4, None),
        (5, ""),
        (None, long_text),
    ]
    rows = collect_sorted_rows(
        drop_near_duplicates(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert column(rows, "doc_id") == [1, 3, 4, 5, None]
    assert_conflicting_columns_preserved(rows)


def test_components_merge_across_edge_partitions(spark):
    nodes = random.Random(3).sample(range(-40, 40), 80)
    edges_df = spark.createDataFrame(pa.table({"a": nodes[:-1], "b": nodes[1:]}))
    assert sorted(component_roots(edges_df, 30).collect()) == [
        (node, -40) for node in range(-39, 40)
    ]


def test_empty_input_returns_no_rows(spark):
    assert not drop_near_duplicates(make_documents(spark, [])).collect()
