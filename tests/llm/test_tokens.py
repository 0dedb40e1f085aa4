"""Tests for token counts, sequence packing and token matrices, against the tokenizers library."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotelake.llm import token_counts
from quotelake.llm.residual_packing import (
    assemble_sequences,
    best_fit,
    pack_pieces,
    token_pieces,
)
from quotelake.llm.token_matrices import (
    as_matrices,
    best_fit_decreasing,
    write_token_matrices,
)
from quotelake.llm.tokenizing import Encoder, load_tokenizer, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
)

BYTES, WORDS = map(tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json"))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, prose(1, 20_000)),
    *[(21, "twice")] * 2,
    (None, "no id"),
]

FRAGMENTS = [*" \n\t'<1!aé́  　\x1c\x85Σİ中", " ", "  ", "The", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(BYTES)


@pytest.fixture(scope="module", params=[BYTES, WORDS], ids=["bytes", "words"])
def counting(request):
    tokenizer = load_tokenizer(request.param)
    return tokenizer, token_counts._TokenCounter(tokenizer)


@settings(deadline=None)
@given(TEXTS)
def test_segmented_encoding_matches_full_text_encoding(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts), 7)
    actual = [ids[start:stop].tolist() for start, stop in pairwise(bounds)]
    assert actual == [[*encode_text(encoder.tokenizer, text), 7] for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_merge_based_token_counts_match_tokenizer(counting, texts):
    tokenizer, counter = counting
    expected = [len(encode_text(tokenizer, text)) for text in texts]
    assert counter.count_texts(pa.array(texts)).tolist() == expected


def test_bpe_merges_leftmost_pair_on_tie():
    assert token_counts.count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2


def test_counts_tokens_for_every_row(spark):
    docs = with_conflicting_columns(make_documents(spark, ROWS)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    rows = collect_sorted_rows(token_counts.count_tokens(docs, WORDS))
    tokenizer = load_tokenizer(WORDS)
    assert column(rows, "n_tokens") == [
        len(encode_text(tokenizer, text)) for _, text in ROWS
    ]
    assert_conflicting_columns_preserved(rows)


def test_rejects_unsupported_tokenizers(tmp_path):
    no_split_tokenizer = Tokenizer.from_file(BYTES)
    no_split_tokenizer.pre_tokenizer = ByteLevel(use_regex=False)
    no_split_tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="span"):
        load_tokenizer(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="every byte"):
        Encoder(WORDS)


def test_pieces_cover_all_tokens_and_only_first_is_partial(spark, encoder):
    rows = [*ROWS, (30, " a" * 63), (31, " a" * 64)]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode_text(encoder.tokenizer, text), 0], "<u4")
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for piece_index, (start, stop) in enumerate(pairwise(bounds)):
            expected[
                doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()
            ] += 1
    pieces = collect_sorted_rows(
        token_pieces(with_conflicting_columns(make_documents(spark, rows)), BYTES, 64)
    )
    assert Counter(tuple(piece.values()) for piece in pieces) == expected


def best_fit_remaining_capacities(sizes, capacity):
    residuals = []
    for size in sizes:
        residual = min(
            (residual for residual in residuals if residual >= size), default=None
        )
        if residual is not None:
            residuals.remove(residual)
        residuals.append((capacity if residual is None else residual) - size)
    return sorted(residuals)


@given(st.lists(st.integers(1, 37), min_size=1))
def test_both_packers_match_reference_best_fit(sizes):
    expected, sizes = (
        best_fit_remaining_capacities(sorted(sizes, reverse=True), 37),
        np.sort(sizes)[::-1],
    )
    for bin_ids in (best_fit(sizes, 37)[0], best_fit_decreasing(sizes, 37)):
        assert (
            sorted(37 - load for load in np.bincount(bin_ids, sizes) if load)
            == expected
        )


def get_sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(
        pieces, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"] or 0
    return list(lengths.values())


def make_lengths_df(spark, lengths):
    return spark.createDataFrame(pa.table({"length": pa.array(lengths, pa.int64())}))


def test_underfilled_bins_merge_across_multiple_tree_levels(spark):
    pieces_df = with_conflicting_columns(make_lengths_df(spark, [3] * 60 + [None, 0]))
    packed_rows = collect_sorted_rows(
        pack_pieces(pieces_df, 200, group_items=8, fan_in=2), "length"
    )
    assert (len(packed_rows), get_sequence_lengths(packed_rows)) == (62, [180])
    assert_conflicting_columns_preserved(packed_rows)


def test_packed_sequence_count_is_near_optimal(spark):
    piece_lengths = random.Random(1).choices(range(1, 61), k=3000)
    sequence_lengths = get_sequence_lengths(
        collect_sorted_rows(
            pack_pieces(make_lengths_df(spark, piece_lengths), 100, 0.99, 400), "length"
        )
    )
    assert sum(sequence_lengths) == sum(piece_lengths) and max(sequence_lengths) <= 100
    assert len(sequence_lengths) <= 1.005 * sum(piece_lengths) / 100


def test_assembled_sequences_preserve_piece_order(spark, encoder):
    packed_df = pack_pieces(
        token_pieces(make_documents(spark, ["b", "a a a", None]), BYTES)
    )
    (sequence,) = assemble_sequences(packed_df).collect()
    assert sequence.doc_ids == [1, 0, 2]
    assert (
        encoder.tokenizer.decode(np.frombuffer(sequence.ids, "<u4").tolist())
        == "a a a!b!!"
    )


def test_rejects_out_of_range_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 lengths"):
        pack_pieces(make_lengths_df(spark, [-1, 10, 11]), 10)


def test_matrices_decode_to_original_texts(spark, encoder, tmp_path):
    docs = with_conflicting_columns(make_documents(spark, ROWS))
    path = str(tmp_path / "out")
    table = write_token_matrices(docs, path, BYTES, 128, window_tokens=1).toArrow()
    matrices = as_matrices(table)
    segments = defaultdict(list)
    flat_bounds = set()
    assert (
        matrices.input_ids.shape == (len(table), 128)
        and matrices.input_ids.itemsize == 2
    )
    assert len(set(table["sequence_id"].to_pylist())) == len(table)
    for i, row in enumerate(table.to_pylist()):
        ids, bounds = matrices.input_ids[i].tolist(), row["cu_seqlens"]
        for doc_id, start, (a, b) in zip(
            row["doc_ids"], row["starts"], pairwise(bounds)
        ):
            segments[doc_id].append((start, ids[a:b]))
        expected_positions = [
            pos for a, b in pairwise([*bounds, 128]) for pos in range(b - a)
        ]
        assert matrices.position_ids[i].tolist() == expected_positions
        assert row["n_tokens"] == bounds[-1] and set(ids[bounds[-1] :]) <= {50256}
        flat_bounds |= {128 * i + bound for bound in [*bounds, 128]}
    assert matrices.cu_seqlens.tolist() == sorted(flat_bounds)
    for (doc_id, text), copies in Counter(ROWS).items():
        ids = [
            token_id for _, segment in sorted(segments[doc_id]) for token_id in segment
        ]
        assert (
            encoder.tokenizer.decode(ids, False)
            == f"{text or ''}<|endoftext|>" * copies
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents(spark, [])
    assert not token_counts.count_tokens(empty_df, WORDS).collect()
    assert not pack_pieces(token_pieces(empty_df, BYTES)).collect()
    assert not write_token_matrices(empty_df, str(tmp_path / "out"), BYTES).collect()
