"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row count score kept node root salt length spans line label toxic threshold notices"
    " token_ids statistics dropped odd.name"
).split()

Rows = list[tuple[int | None, str | None]]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text)`` rows with a null language and conflicting columns."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(2)


def words(num_words: int, seed: int, vocab_size: int = 5_000) -> list[str]:
    """Generate synthetic words. Short words are the most frequent, as in natural language."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "ne", "ra", "si", "to", "vu"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate ``num_words`` synthetic words, grouped into sentences."""
    sampled_words = words(num_words, seed)
    return " ".join(
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, num_words, 9)
    )


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
