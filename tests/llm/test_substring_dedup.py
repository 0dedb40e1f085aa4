"""Tests for content-defined chunking and the substring deduplication that uses it."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import substring_dedup
from quotelake.llm.arrays import padded_bytes
from quotelake.llm.substring_dedup import (
    chunk_boundaries,
    drop_repeated_passages,
    gear_hashes,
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


def get_removed_spans(*texts):
    """Return the chunk boundaries of the last text as byte offsets from its start."""
    data, text_bounds = padded_bytes(pa.array(texts), 16)
    row_indices, boundaries, _ = chunk_boundaries(data, text_bounds, 8)
    return (boundaries[row_indices == len(texts) - 1] - text_bounds[-2]).tolist()


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(prose(1).encode(), np.uint8)
    expected, rolling_hash = [], 0
    for i in range(len(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(data[i : i + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    text, prefix = prose(1, 500), "three more words "
    before = get_removed_spans(text)
    after = get_removed_spans(prefix + text)
    assert len(before) > 80 and len(set(np.diff(before))) > 5
    assert {boundary + len(prefix) for boundary in before if boundary > 120} <= set(
        after
    )
    assert get_removed_spans("another document", text) == before


@settings(deadline=None, max_examples=300)
@given(st.integers(), st.integers(0, 30), st.integers(0, 30), st.integers(1, 6))
def test_always_detects_shared_51_word_passage(seed, offset_a, offset_b, word_length):
    rng = random.Random(seed)

    def make_random_words(count):
        return ["".join(rng.choices("abc", k=word_length)) for _ in range(count)]

    passage = make_random_words(51)
    texts = [
        " ".join(make_random_words(n) + passage + make_random_words(30 - n))
        for n in (offset_a, offset_b)
    ]
    batch = pa.record_batch({"doc_id": [1, 2], "version": [0, 0], "text": texts})
    (shard,) = substring_dedup._partition_runs([batch], 28, 8, 1)
    assert set(substring_dedup._find_duplicate_runs(shard)["doc_id"].to_pylist()) == {
        1,
        2,
    }


def test_frequent_passage_is_sent_to_shards_only_twice_per_task():
    id_pairs = np.arange(400).reshape(-1, 2)
    columns = {"version": [0, 0], "text": [prose(1)] * 2}
    batches = (pa.record_batch({"doc_id": pair, **columns}) for pair in id_pairs)
    blocks = pa.Table.from_batches(
        substring_dedup._partition_runs(batches, 28, 8, 1000)
    )
    _, doc_ids, *_, is_resolved = substring_dedup._RUN_LAYOUT.gather(blocks)
    assert set(doc_ids[~is_resolved]) == {0, 1}
    assert np.bincount(blocks["shard"]).max() < 10


def test_keeps_first_occurrence_and_removes_only_duplicate_passages(spark):
    passage = prose("passage", 120)
    short_passage = prose("short", 26)
    texts = [f"{prose(i, i)} {passage} {prose(-i - 1, 9)}" for i in range(60)]
    texts += [f"{prose(i)} {short_passage} {prose(-i)}" for i in range(100, 110)]
    docs = with_conflicting_columns(make_documents(spark, texts))
    rows = collect_sorted_rows(drop_repeated_passages(docs, shard_records=300))
    assert_conflicting_columns_preserved(rows)
    assert (rows[0]["text"], rows[0]["n_shared_bytes"] > 0) == (texts[0], True)
    for row, text in zip(rows[1:60], texts[1:]):
        ((start, stop),) = (span.values() for span in row["removed_spans"])
        assert text[start:stop] in f"{passage} " and stop - start > 0.75 * len(passage)
        assert (row["text"], row["n_removed_bytes"]) == (
            text[:start] + text[stop:],
            stop - start,
        )
    assert column(rows[60:], "text") == texts[60:]
    assert not any(row["n_shared_bytes"] or row["removed_spans"] for row in rows[60:])


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    doubled_text = f"{prose(2)} {prose(2)}"
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E80)))
    texts = [
        (20, long_text),
        (21, long_text),
        (22, doubled_text),
        (22, doubled_text),
        (23, cjk_text),
        (24, cjk_text),
    ]
    rows = collect_sorted_rows(
        drop_repeated_passages(
            make_documents(spark, [*EDGE_CASE_TEXTS, *texts, (None, long_text)])
        )
    )
    assert column(rows, "text") == [
        *EDGE_CASE_TEXTS,
        long_text,
        "",
        doubled_text,
        doubled_text,
        cjk_text,
        "",
        long_text,
    ]


def test_removes_only_duplicate_text_when_rows_share_doc_id(spark):
    docs = make_documents(spark, [(1, prose(1)), (2, prose(1)), (2, prose(2))])
    assert sorted(
        column(collect_sorted_rows(drop_repeated_passages(docs))[1:], "text")
    ) == ["", prose(2)]


def test_empty_input_returns_no_rows(spark):
    assert not drop_repeated_passages(make_documents(spark, [])).collect()
