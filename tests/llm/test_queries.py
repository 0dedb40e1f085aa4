"""Integration tests for the queries and the pipeline on the sample corpus."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import __main__ as command_line
from quotelake.llm import queries
from quotelake.llm.tables import checkpoint_to_scratch
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    column,
    make_documents,
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
)

SQL_BY_QUERY = {
    queries.near_duplicate_vectors: queries.NEAR_DUPLICATE_VECTORS_SQL,
    queries.near_duplicate_texts: queries.NEAR_DUPLICATE_TEXTS_SQL,
    queries.repeated_lines: queries.REPEATED_LINES_SQL,
    queries.quality_verdicts: queries.QUALITY_MEASURES_SQL,
}
PER_DOCUMENT_QUERIES = [
    queries.token_counts,
    queries.source_mix,
    queries.perplexity_verdicts,
    queries.repeated_passages,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(
        query(spark, medium_tables).select(expected.column_names), expected
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_one_row_per_document(spark, small_tables, query):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert column(collect_sorted_rows(query(spark, small_tables)), "doc_id") == column(
        collect_sorted_rows(docs), "doc_id"
    )


def test_packing_queries_have_equal_token_totals(spark, small_tables):
    piece_total_df = queries.packed_pieces(spark, small_tables).agg(F.sum("length"))
    sequence_total_df = queries.token_matrices(spark, small_tables).agg(
        F.sum("n_tokens")
    )
    assert piece_total_df.first()[0] == sequence_total_df.first()[0] > 0


def test_query_runs_from_cli(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "verdicts")
    command_line.main(
        ["quality_verdicts", "--tables", small_tables, "--output", output_path]
    )
    assert set(
        column(collect_sorted_rows(spark.read.parquet(output_path)), "kept")
    ) == {False, True}


def test_pipeline_applies_each_stage(spark):
    footer = "A footer that many documents share."
    body = prose("body", 3000)
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, f"{prose(doc_id)}\nMenu\n{footer}") for doc_id in (20, 21, 22)),
        (23, body),
        (23, body),
        (24, f"{body} And a little more."),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts)).selectExpr(
        "*",
        "if(doc_id < 23, NULL, 'a') AS source",
        "0L AS n_chars",
        "'mine' AS n_lines",
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_scratch(stage(spark, docs, ""), name)
        results[name] = collect_sorted_rows(docs)
    assert column(results["quality_rules"], "doc_id") == [20, 21, 22, 23, 23, 24]
    expected = [prose(20), prose(21), f"{prose(22)}\n{footer}", body]
    assert column(results["near_duplicates"], "text") == expected
    assert column(results["near_duplicates"], "n_chars") == list(map(len, expected))
    mixed_ids = column(results["source_mixing"], "doc_id")
    assert mixed_ids[:9] == [20, 20, 20, 21, 21, 21, 22, 22, 22]
    assert [
        row["doc_id"] for row in results["packing"] if row["piece"] == 0
    ] == mixed_ids
    assert_conflicting_columns_preserved(results["source_mixing"])


@pytest.mark.parametrize("count", [0, 200])
def test_pipeline_runs_from_input_directory(spark, small_tables, tmp_path, count):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(count)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_ids = set(
        column(collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))), "doc_id")
    )
    assert 0.3 * count <= len(packed_ids) <= 0.9 * count
