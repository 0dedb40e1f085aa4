"""Full-table queries for each operator, taking a SparkSession and a directory of input tables.

Where a result can be expressed in plain SQL, a ``_SQL`` constant holds the equivalent DuckDB query.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.embedding_dedup import embedding_groups
from quotelake.llm.jaccard_join import near_duplicate_groups
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.mixing import explode_copies, plan_mix, word_count
from quotelake.llm.perplexity import (
    keep_by_quantile,
    score_documents,
    train_model,
    trusted_documents,
)
from quotelake.llm.quality_rules import evaluate_quality
from quotelake.llm.residual_packing import pack_pieces, token_pieces
from quotelake.llm.substring_dedup import drop_repeated_passages
from quotelake.llm.tables import WORD_PATTERN, checkpoint_to_scratch, text_or_empty
from quotelake.llm.token_counts import count_tokens
from quotelake.llm.token_matrices import write_token_matrices
from quotelake.llm.tokenizing import tokenizer_file
from quotelake.runtime.scratch import scratch_path
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.sources.tables import read_as_stored

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
TRAINING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"

_ASCII_CASES_SQL = f"'{ascii_uppercase}', '{ascii_lowercase}'"

_COMPONENTS_SQL = """
reached AS (
    SELECT id, id AS other FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_parallelism(read_as_stored(spark, tables_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    pieces = token_pieces(docs, tokenizer_file(TRAINING_VOCABULARY), CONTEXT_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return packing_plan(_read_documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, tables_dir), tokenizer_file(COUNTING_VOCABULARY)
    )
    return counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    sizes = _read_documents(spark, tables_dir).select(
        "doc_id",
        "source",
        word_count().alias("size"),
        F.monotonically_increasing_id().alias("at"),
    )
    mix_plan = plan_mix(
        checkpoint_to_scratch(sizes, "sizes"), SOURCE_WEIGHTS, size=F.col("size")
    )
    sampled_sizes = (
        explode_copies(mix_plan).groupBy("at").agg(F.sum("size").alias("taken"))
    )
    return mix_plan.join(sampled_sizes, "at", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "zeroifnull(taken) AS taken",
        "source",
        "copies",
    )


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return all documents as rows of 2,048 token ids, with positions and segments."""
    return write_token_matrices(
        _read_documents(spark, tables_dir),
        scratch_path(spark, "token-matrices"),
        tokenizer_file(TRAINING_VOCABULARY),
        CONTEXT_TOKENS,
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-rule removals and keep/drop decision."""
    evaluated = evaluate_quality(
        _read_documents(spark, tables_dir).select("doc_id", "text")
    )
    return evaluated.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


QUALITY_MEASURES_SQL = rf"""
WITH worded AS (
    SELECT doc_id, text, regexp_extract_all(text, '{WORD_PATTERN}') AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
triples AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, one, two, three) AS n
    FROM (
        SELECT doc_id, unnest(range(len(words) - 2)) AS place, unnest(words[:-3]) AS one,
            unnest(words[2:-2]) AS two, unnest(words[3:]) AS three
        FROM worded WHERE len(words) >= 3
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM triples WHERE n > 1)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '{WORD_PATTERN}')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score perplexity with a trigram model trained on trusted documents and flag those to keep."""
    docs = _read_documents(spark, tables_dir)
    model = train_model(
        trusted_documents(docs, read_as_stored(spark, tables_dir, "labels"))
    )
    return keep_by_quantile(score_documents(docs, model))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return drop_repeated_lines(
        _read_documents(spark, tables_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(trim(line, ' \t\n\v\f\r'), {_ASCII_CASES_SQL}) AS key FROM lines
),
owners AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(owner <> doc_id, false) AS lost FROM keyed LEFT JOIN owners USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return each text with its removed spans."""
    return drop_repeated_passages(
        _read_documents(spark, tables_dir).select("doc_id", "text")
    )


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_groups(_read_documents(spark, tables_dir))


NEAR_DUPLICATE_TEXTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_CASES_SQL}), '{WORD_PATTERN}') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id AS id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM documents LEFT JOIN shingles ON doc_id = id GROUP BY doc_id
),
shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b, n = x.size AND n = y.size AS same
    FROM shared JOIN nodes x ON a = x.id JOIN nodes y ON b = y.id
    WHERE 100 * n >= 75 * (x.size + y.size - n)
),
{_COMPONENTS_SQL}
SELECT id AS doc_id, size AS n_shingles, component_id,
    coalesce((SELECT min(b) FROM links WHERE a = id AND same), id) AS class_id
FROM nodes JOIN components USING (id)
"""


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each embedding's match count and component at cosine >= 0.98 within its label."""
    return embedding_groups(read_as_stored(spark, tables_dir, "embeddings"))


NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
),
{_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""
