"""Tests for the minimal perfect hash and the line deduplication that uses it."""

import numpy as np
import pytest

from quotelake.llm.line_dedup import (
    build_index,
    drop_repeated_lines,
    line_hashes,
    probe_index,
)
from quotelake.llm.perfect_hash import PerfectHash
from quotelake.llm.tables import checkpoint_to_scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
)

FOOTER = "exactly twenty chars"


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    # Many keys share their high or low half, so the hash must use both.
    high, low = np.divmod(np.arange(count, dtype=np.uint64), 200)
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 3.5 * count + 256


def test_keeps_frequent_line_only_in_last_document(spark):
    short_line = "é" * 19
    rare_line = "a line in only two documents"
    accented_line = "É is not é in a long line"
    texts = [
        (1, f"first\n \t{FOOTER.upper()}\r\n{short_line}\n{FOOTER}\n"),
        (2, FOOTER),
        (3, f"{rare_line}\n{rare_line}\n{short_line}\n{accented_line}"),
        (4, f"{rare_line}\n{accented_line.lower()}"),
        (5, f"{FOOTER}\n{short_line}\n{FOOTER}\n{accented_line}"),
        (None, FOOTER),
    ]
    rows = collect_sorted_rows(
        drop_repeated_lines(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert column(rows, "text") == [
        f"first\n{short_line}\n",
        "",
        *(text for _, text in texts[2:]),
    ]
    assert column(rows, "n_lines") == [5, 1, 4, 2, 4, 1]
    assert column(rows, "n_dropped") == [2, 1, 0, 0, 0, 0]
    assert_conflicting_columns_preserved(rows)


def test_preserves_edge_case_texts_and_counts_duplicate_rows_separately(spark):
    long_text = "\n".join(prose(seed, 3) for seed in range(30_000))
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text}\nend"),
        (21, long_text),
        (21, long_text),
    ]
    rows = collect_sorted_rows(drop_repeated_lines(make_documents(spark, texts)))
    assert column(rows, "text") == [*EDGE_CASE_TEXTS, "end", long_text, long_text]
    assert column(rows, "n_lines")[:2] == [1, 1]


@pytest.mark.usefixtures("tiny_groups")
def test_deduplicates_line_shared_by_all_documents_across_tasks(spark):
    unique_lines = [prose(seed, 5) for seed in range(150)]
    rows = collect_sorted_rows(
        drop_repeated_lines(
            make_documents(spark, [f"{line}\n{FOOTER}" for line in unique_lines])
        )
    )
    assert column(rows, "text") == [*unique_lines[:-1], f"{unique_lines[-1]}\n{FOOTER}"]


def test_fingerprints_reject_unindexed_lines(spark):
    indexed_df = line_hashes(
        make_documents(spark, [FOOTER, FOOTER, *map(prose, range(300))])
    )
    probe_df = line_hashes(
        make_documents(spark, [*map(prose, range(300, 600)), FOOTER])
    )
    (match,) = collect_sorted_rows(
        probe_index(checkpoint_to_scratch(build_index(indexed_df), "index"), probe_df)
    )
    assert (match["doc_id"], match["n_docs"], match["owner"]) == (300, 2, 1)


def test_empty_input_returns_no_rows(spark):
    assert not drop_repeated_lines(make_documents(spark, [])).collect()
