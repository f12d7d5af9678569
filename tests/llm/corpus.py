"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.schemas import DOUBLE, LONG, TEXT, record
from tests.rows import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key hash salt _salt number node rank size content label score spans found ids length"
    " offset kept sketch vector graded scored component weight a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru ta shi po"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


VERY_LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, VERY_LONG_TEXT),
    (5, generate_text(5, 30)),
    (5, generate_text(5, 30)),
    (None, generate_text(6, 30)),
    (7, "\x00 \ufeff 😀 e\u0301 日本語"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return with_conflicting_columns(
        make_df(spark, record(doc_id=LONG, text=TEXT), records)
    )


def make_labels_df(
    spark: SparkSession, label_column: str, rows: Iterable[tuple]
) -> DataFrame:
    records = [{"doc_id": doc_id, label_column: label} for doc_id, label in rows]
    return make_df(spark, record(doc_id=LONG, **{label_column: DOUBLE}), records)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[src]:
                components[node] = components[src]
    return components


def smallest_id(rows: list[tuple], indices: Iterable[int]) -> int | None:
    return min({rows[index][0] for index in indices} - {None}, default=None)
