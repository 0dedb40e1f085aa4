"""Quality filtering by perplexity under an n-gram model of trusted text, thresholded per language.

The model is a sharded table that is joined with the documents' n-grams. To keep that join small, a
fixed-size summary is broadcast: short codes and weights for the most frequent words, and a bit
filter that rejects most unseen words. Hot shards are replicated. The join runs in several passes
over the shards, so only a fraction of its shuffle data is on disk at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    WINDOW_BYTES,
    lengths_to_bounds,
    row_sums,
    bounds_to_row_indices,
    run_bounds,
    iter_text_batches,
)
from quotelake.llm.hashing import mix64
from quotelake.llm.kneser_ney import (
    WEIGHT_UNIT,
    ModelSummary,
    count_ngrams,
    to_log_weights,
    ngram_keys,
    assign_shards,
    shard_weights,
    summarize_model,
)
from quotelake.llm.number_blocks import (
    BLOCK_SCHEMA,
    deal,
    gather,
    iter_block_chunks,
    stack_fields,
)
from quotelake.llm.tables import (
    broadcast_object,
    null_safe_key,
    join_lookup,
    texts_with_ids,
    partition_count,
    checkpoint_to_scratch,
    text_or_empty,
)
from quotelake.llm.word_codes import BEGIN, NO_WORD, UNKNOWN
from quotelake.operators.skew import broadcast_if_small
from quotelake.runtime.session import overrides
from quotelake.runtime.tasks import arrow_schema

# Relative precision of the perplexity thresholds.
_HISTOGRAM_RESOLUTION = 1e-4
# Send text in small Arrow batches to leave Python worker memory for the model.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": WINDOW_BYTES}

_SUMS_SCHEMA = "doc_id long, version int, weight long, n_tokens long"


def trusted_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int | None = None
) -> DataFrame:
    """Return the documents labelled with ``quality`` 1 and not as ``toxic``.

    To hold out documents for evaluation, set ``max_docs`` to sample that many ids by hash.
    """
    ids = (
        labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    if max_docs is not None:
        ids = ids.orderBy(F.xxhash64("doc_id")).limit(max_docs)
    return docs.join(broadcast_if_small(ids), "doc_id", "left_semi")


def train_model(
    trusted_docs: DataFrame,
    order: int = 3,
    shard_ngrams: int = 1 << 19,
    ranked_words: int = 1 << 20,
) -> DataFrame:
    """Train a Kneser-Ney model on ``text`` and return it as a table that can be stored and reused.

    Words are not normalized. Duplicate rows are each counted, and null text is treated as empty.
    No n-grams are pruned. Up to ``ranked_words`` words get short codes, which saves space without
    affecting scores.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    texts = trusted_docs.select(text_or_empty().alias("text"))
    with overrides(trusted_docs.sparkSession, _SMALL_BATCH_CONF):
        return count_ngrams(texts, order, shard_ngrams, ranked_words)


def score_documents(
    docs: DataFrame, model: DataFrame, task_bytes: int = 32 << 20, passes: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``perplexity`` over its words and end token.

    Each task probes one shard with up to ``task_bytes`` of text's worth of n-grams; shards with more
    probes are replicated. Each of up to ``passes`` passes scans the texts and probes a subset of the
    shards, so more passes take longer but use less disk. Duplicate rows are each scored, and null
    text is treated as empty. Rows with a null id get a null perplexity. A model trained on no text
    gives every text a perplexity of 1.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    summary = summarize_model(model)
    summary_bc = broadcast_object(docs.sparkSession, summary)
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long"), "lang", F.hash(text), F.octet_length(text)
    )
    rows = checkpoint_to_scratch(
        rows.toDF("doc_id", "lang", "version", "n_bytes"), "scored-rows"
    )
    texts = texts_with_ids(docs).withColumn("version", F.hash("text"))
    by_id = rows.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = by_id.agg(
        F.expr("sum(n_bytes) AS n"), F.expr("min(version) < max(version) AS reused")
    )
    n_bytes, has_reused_ids = id_stats.agg(F.sum("n"), F.bool_or("reused")).first()
    if not has_reused_ids:
        # The version distinguishes texts that share an id. If there are none, zero it to save space.
        rows, texts = (df.withColumn("version", F.lit(0)) for df in (rows, texts))

    n_groups = partition_count(n_bytes, task_bytes)
    with overrides(docs.sparkSession, _SMALL_BATCH_CONF):
        partial_sums, probe_counts = _score_ranked_words(
            texts, summary_bc, summary.n_shards
        )
        replica_counts = -(
            -probe_counts // partition_count(int(probe_counts.sum()), n_groups)
        )
        n_passes = min(passes, n_groups, np.count_nonzero(replica_counts))
        load_ranks = np.argsort(np.argsort(-probe_counts, kind="stable"))
        for pass_idx in range(n_passes):
            pass_replicas = replica_counts * (load_ranks % n_passes == pass_idx)
            pass_sums = _probe_shards(texts, model, summary_bc, pass_replicas, n_groups)
            partial_sums = partial_sums.union(
                checkpoint_to_scratch(pass_sums, "weights")
            )
    by_text = partial_sums.groupBy("doc_id", "version")
    perplexity = F.exp(-F.sum("weight") * WEIGHT_UNIT / F.sum("n_tokens")).alias(
        "perplexity"
    )
    scores = checkpoint_to_scratch(by_text.agg(perplexity), "perplexities")
    summary_bc.unpersist()
    return rows.join(scores, ["doc_id", "version"], "left").select(
        "doc_id", "lang", "perplexity"
    )


def keep_by_quantile(scores: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add ``threshold``, the given perplexity quantile per ``lang``, and the ``kept`` flag.

    The quantile comes from a fine-grained histogram of all rows, so no language has to fit in one
    task. It is an observed perplexity, and all ties are kept. A null language forms its own group.
    Rows with a null perplexity are neither counted nor kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    keyed = scores.select(
        "doc_id", "lang", "perplexity", null_safe_key("lang").alias("key")
    )
    keyed = checkpoint_to_scratch(keyed, "scores")
    bucket = F.floor(F.log("perplexity") / _HISTOGRAM_RESOLUTION).alias("step")
    by_bucket = keyed.filter("perplexity IS NOT NULL").groupBy("key", bucket)
    histogram = by_bucket.agg(
        F.count("*").alias("n"), F.max("perplexity").alias("highest")
    )
    lang_window = Window.partitionBy("key")
    cdf = F.sum("n").over(lang_window.orderBy("step")) / F.sum("n").over(lang_window)
    upper_buckets = histogram.withColumn("share", cdf).filter(
        F.col("share") >= quantile
    )
    thresholds = upper_buckets.groupBy("key").agg(F.min("highest").alias("threshold"))
    with_thresholds = join_lookup(keyed, thresholds, "key", "doc_id").drop("key")
    return with_thresholds.withColumn(
        "kept", F.expr("coalesce(perplexity <= threshold, false)")
    )


def _find_unresolved_ngrams(
    words: np.ndarray, summary: ModelSummary
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the end positions and shards of the n-grams that the summary cannot resolve.

    Rare unigrams come first, and their count is also returned.
    """
    rare_idx = np.flatnonzero(words >= summary.codes.first_rare)
    is_known = words != UNKNOWN
    bigram_idx = np.flatnonzero(
        is_known[:-1] & is_known[1:] & (words[1:] != BEGIN) & (summary.order > 1)
    )
    ngrams_by_order = stack_fields(words[rare_idx]), stack_fields(
        words[bigram_idx], words[1:][bigram_idx]
    )
    shards = np.concatenate(
        [assign_shards(ngrams, summary.n_shards) for ngrams in ngrams_by_order]
    )
    return np.concatenate([rare_idx, bigram_idx + 1]), shards, len(rare_idx)


def _score_ranked_words(
    texts: DataFrame, summary_bc: Broadcast, n_shards: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each text's token count and summary-only weight, and the probe count per shard."""
    schema = f"{_SUMS_SCHEMA}, loads array<long>"
    batch_schema = arrow_schema(schema)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = summary_bc.value
        probe_counts = np.zeros(n_shards, np.int64)
        for batch in iter_text_batches(batches):
            words, bounds = summary.codes.framed(batch["text"], summary.order)
            n_tokens = np.diff(bounds) - (summary.order - 1)
            ranked = np.where(
                (words != BEGIN) & (words < summary.codes.first_rare), words, NO_WORD
            )
            weights = row_sums(summary.weights[ranked.view(np.int64)], bounds)
            weights += summary.weights[BEGIN] + n_tokens * to_log_weights(summary.even)
            probe_counts += np.bincount(
                _find_unresolved_ngrams(words, summary)[1], minlength=n_shards
            )
            sums = _build_sums_batch(
                batch["doc_id"], batch["version"], weights, n_tokens
            )
            yield sums.append_column(
                "loads", pa.nulls(len(sums), batch_schema.field("loads").type)
            )
        yield pa.RecordBatch.from_pylist([{"loads": probe_counts}], batch_schema)

    scored = checkpoint_to_scratch(texts.mapInArrow(score_partition, schema), "weights")
    shard_loads = scored.selectExpr("posexplode(loads) AS (shard, n)").groupBy("shard")
    shard_loads = shard_loads.agg(F.sum("n").alias("n")).toArrow()
    probe_counts = np.zeros(n_shards, np.int64)
    probe_counts[shard_loads["shard"].to_numpy()] = shard_loads["n"].to_numpy()
    return scored.filter("loads IS NULL").drop("loads"), probe_counts


def _probe_shards(
    texts: DataFrame,
    model: DataFrame,
    summary_bc: Broadcast,
    replica_counts: np.ndarray,
    n_groups: int,
) -> DataFrame:
    """Sum each text's weight over the shards that have replicas. Replicas get sequential ids."""

    def emit_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            yield from _partition_probes(
                batch, summary_bc.value, replica_counts
            ).to_batches()

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        return _score_shard_probes(probes, shard, summary_bc.value, n_groups)

    def sum_weights(blocks: pa.Table) -> pa.Table:
        partial_sums = pa.table(
            list(gather(blocks, 3).view(np.int64)), ["doc_id", "version", "weight"]
        )
        by_text = partial_sums.group_by(["doc_id", "version"], use_threads=False)
        sums = by_text.aggregate([("weight", "sum")])
        ids, versions, weights = (column.to_numpy() for column in sums.columns)
        return pa.table(
            _build_sums_batch(
                ids, versions.astype(np.int32), weights, np.zeros_like(weights)
            )
        )

    shards = bounds_to_row_indices(lengths_to_bounds(replica_counts))
    replica_ids = pa.table({"shard": shards, "copy": np.arange(len(shards))})
    replicas = model.join(
        F.broadcast(texts.sparkSession.createDataFrame(replica_ids)), "shard"
    )
    replicas = replicas.drop("shard").withColumnRenamed("copy", "shard")
    join_inputs = texts.mapInArrow(emit_probes, BLOCK_SCHEMA), replicas
    # Repartition explicitly: blocks are so compact that size-based partitioning gives too few tasks.
    probes, replicas = (
        df.repartition(2 * len(shards), "shard").groupBy("shard") for df in join_inputs
    )
    partial_sums = probes.cogroup(replicas).applyInArrow(probe_shard, BLOCK_SCHEMA)
    return partial_sums.groupBy("shard").applyInArrow(sum_weights, _SUMS_SCHEMA)


def _partition_probes(
    batch: pa.RecordBatch, summary: ModelSummary, replica_counts: np.ndarray
) -> pa.Table:
    """Route each unresolved n-gram, with its document id and version, to a replica of its shard."""
    words, bounds = summary.codes.framed(batch["text"], summary.order)
    ends, shards, n_rare = _find_unresolved_ngrams(words, summary)
    active_idx = np.flatnonzero((replica_counts > 0)[shards])
    ends = ends[active_idx]
    shards = shards[active_idx]
    ngrams = words[ends + np.arange(1 - summary.order, 1)[:, None]]
    doc_idx = bounds_to_row_indices(bounds)[ends]
    ngrams[:-1, : np.searchsorted(active_idx, n_rare)] = NO_WORD
    doc_keys = stack_fields(
        batch["doc_id"].to_numpy(), batch["version"].to_numpy().view(np.uint32)
    )
    salts = (ngram_keys(doc_keys) >> 1).view(np.int64)
    replica_ids = (
        lengths_to_bounds(replica_counts)[shards]
        + salts[doc_idx] % replica_counts[shards]
    )
    return deal(stack_fields(doc_keys.take(doc_idx, axis=1), ngrams), replica_ids)


def _score_shard_probes(
    probes: pa.Table, shard: pa.Table, summary: ModelSummary, n_groups: int
) -> pa.Table:
    """Return each document's partial log-likelihood from one shard, partitioned by document."""
    weights = shard_weights(shard, summary)
    values = np.append(weights.to_numpy(), 0)
    partial_sums = [np.empty((3, 0), np.uint64)]
    for chunk in iter_block_chunks(probes):
        doc_keys, ngrams = np.split(gather(chunk, 2 + summary.order), [2])
        weight_idx = weights.index.get_indexer(ngram_keys(ngrams[-2:]))
        probe_weights = values[weight_idx]
        candidates = np.arange(len(weight_idx))
        for length in range(3, summary.order + 1):
            # An n-gram can only be in the model if its suffix is.
            candidates = candidates[
                (weight_idx >= 0) & (ngrams[-length, candidates] != NO_WORD)
            ]
            weight_idx = weights.index.get_indexer(
                ngram_keys(ngrams[-length:].take(candidates, axis=1))
            )
            probe_weights[candidates] += values[weight_idx]
        doc_bounds = run_bounds(*doc_keys)
        sums = stack_fields(
            doc_keys[:, doc_bounds[:-1]], row_sums(probe_weights, doc_bounds)
        )
        partial_sums.append(sums[:, sums[2] != 0])
    partial_sums = np.hstack(partial_sums)
    return deal(partial_sums, (mix64(partial_sums[0]) % n_groups).view(np.int64))


def _build_sums_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc_id", "version", "weight", "n_tokens"])
