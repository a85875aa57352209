"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "size",
    "source",
    "spans",
    "body",
    "digest",
    "piece",
    "label",
    "hash",
    "offset",
    "count",
)


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and extra columns that collide with internal column names."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CLASHING_COLUMNS])


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
