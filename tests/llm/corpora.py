"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "block",
    "component",
    "copies",
    "copy",
    "count",
    "ids",
    "kept",
    "length",
    "offset",
    "root",
    "score",
    "shard",
    "size",
    "spans",
    "tile",
    "toxic",
    "value",
    "version",
)


def words(num_words: int, seed: int, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(words(num_words, seed, alphabet))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345",
    "Größe ünd 語 🙂 " * 9,
    "nul\0 inside\0" * 12,
    "a" * 5000,
    "no break  space ",
    generate_text(30_000, seed=99),
]


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def smallest_connected(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
