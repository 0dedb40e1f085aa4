"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves the input columns and keeps ``n_chars`` in sync with the text. See
each stage's operator for how it handles null, empty, duplicate and very long rows. Extra columns
are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.jaccard_join import drop_near_duplicates
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.mixing import mix_sources
from quotelake.llm.quality_rules import clean_documents
from quotelake.llm.queries import SOURCE_WEIGHTS, packing_plan
from quotelake.llm.tables import unnest_columns, nest_columns
from quotelake.runtime.scratch import scratch_path, scratch_scope
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.sources.tables import read_as_stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip non-prose lines and drop documents that are short, repetitive or mostly stripped."""
    return _recompute_n_chars(clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents. Documents left empty are retained."""
    deduplicated = drop_repeated_lines(
        nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    return _recompute_n_chars(unnest_columns(deduplicated, "text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.75)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights cycling through 1, 2, 3. Copies keep their IDs."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, to a 2,048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_as_stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, ensure_parallelism(docs), sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
