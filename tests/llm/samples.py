"""Helpers for building small test inputs. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "score",
    "size",
    "words",
    "count",
    "length",
    "found",
    "times",
    "node",
    "host",
    "shingles",
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions, adding any ``CONFLICTING_COLUMNS`` not in the schema."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )


def prose(
    rng: random.Random, n_words: int, syllables: str = "ta ne ri mo lu sa ke vi do pa"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
