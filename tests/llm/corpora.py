"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "size",
    "count",
    "score",
    "start",
    "spans",
    "content",
    "group",
    "keep_id",
    "fingerprint",
)


def words(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def make_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, n_words, alphabet))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus from ``texts`` with IDs starting at 0, in shuffled order across three partitions."""
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return table(spark, rows)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = COLUMNS
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3).checkpoint()


EDGE_CASE_ROWS = [
    (-5, make_text("shared", 80), "xx", "web"),
    (1, None, None, None),
    (2, "", "xx", None),
    (3, " \t\n\x0b\x0c\r", None, "web"),
    (4, make_text("shared", 80), "xx", "web"),
    (4, make_text("shared", 80), "xx", "web"),
    (5, "short", "xx", "web"),
    (5, "the longer of two texts with one id", "xx", "books"),
    (None, make_text("shared", 80), "xx", "web"),
    (6, make_text("long", 60_000), "xx", "books"),
    (7, "x" * 30_000, "xx", "books"),
    (
        8,
        "Ünï\N{NO-BREAK SPACE}çode 日本語 \N{GRINNING FACE} \x00\x00 İ " * 9,
        "yy",
        "É",
    ),
    (2**62, make_text("shared", 80), "xx", "web"),
]

# Expected texts after deduplicating on doc_id: the longest text for each non-null ID.
EDGE_CASE_TEXTS = dict(
    sorted(
        {
            doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
        }.items()
    )
)


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with nulls, empty and very long texts, duplicate rows and IDs, and colliding column names."""
    return table(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("mine") for name in CLASHING_NAMES}
    )


def assert_columns_untouched(df: DataFrame) -> None:
    assert df.columns[: 4 + len(CLASHING_NAMES)] == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CLASHING_NAMES,
    ]
    assert {value for row in df.select(*CLASHING_NAMES).collect() for value in row} == {
        "mine"
    }


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_sample_rows(data_dir, "documents")
        )
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect ``df`` into a dict keyed by its first column, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
