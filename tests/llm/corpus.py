"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "version",
    "lost",
    "new",
    "spans",
    "words",
    "item",
    "turn",
    "a.b",
    "x y",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words \n\n",
    "It's 2026; we'll pay $1,000.50!",
    "É ΟΔΟΣ İstanbul 中文　😀\x00\x85 end",
    "a <|endoftext|>  <|startoftext|>b<|ENDOFTEXT|>",
    "x" * 5000,
]


def generate_words(seed: object, count: int, vocab_size: int = 10**9) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(count)]


def prose(seed: object, count: int = 60) -> str:
    return " ".join(generate_words(seed, count)) + "."


def make_documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Build a documents DataFrame from texts (auto-numbered), (ID, text) pairs or an ID-to-text mapping."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted_rows(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts sorted by ``key``, nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
