"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are written as Parquet to the shared
folder and read back, so losing an executor recomputes at most part of one stage, and every stage's
output can be inspected afterwards.

Each operator documents how it handles null texts, duplicate rows, null ids and empty tables.
All stages except the last preserve their input columns, including any extra ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barlytics.llm.exact_dedup import drop_exact_duplicates
from barlytics.llm.near_dedup import drop_near_duplicates
from barlytics.llm.pii import sanitise_texts
from barlytics.llm.quality import keep_good_documents
from barlytics.llm.queries import (
    QUALITY_THRESHOLD,
    packing_manifest,
    read_table,
    trusted_documents,
)
from barlytics.session import build_session, new_work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Long texts are scored without truncation. Duplicate rows are all kept or all dropped.
    """
    return keep_good_documents(
        docs, trusted_documents(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null and empty texts are treated as equal. Long texts are compared without truncation, and
    duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Null and empty texts never match and are all kept. Long texts are compared without truncation,
    and duplicate rows that contain words are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal identifiers (PII) and the terms that disclose them, and recompute ``n_chars``.

    All rows are kept, including duplicates. Null texts stay null, and long texts are not truncated.
    """
    return sanitise_texts(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and assign each chunk a position in a 2,048-token sequence.

    A null or empty text yields only the end token, and long texts are split into chunks. Duplicate
    rows are packed separately.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder, and return the packed pieces."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
