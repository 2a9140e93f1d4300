"""Queries that run each corpus operator on a full dataset table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from barlytics.llm import bpe, packing, pii
from barlytics.llm.divergence import audit_sources
from barlytics.llm.exact_dedup import find_exact_duplicates
from barlytics.llm.licenses import scan_licenses
from barlytics.llm.line_dedup import drop_recurring_lines
from barlytics.llm.minhash import SimilaritySettings
from barlytics.llm.near_dedup import find_near_duplicates
from barlytics.llm.prefix_trie import PrefixTrie, hash_terminal_ids
from barlytics.llm.quality import score_quality
from barlytics.llm.top_k import quantise, top_k
from barlytics.llm.toxicity import score_toxicity
from barlytics.llm.vocabulary import Vocabulary, get_tokenizer_path
from barlytics.sources.dataset import Dataset

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
WEIGHT_SCALE = 1024
QUERY_STRIDE = 100


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and the spans that sanitising would replace."""
    sanitised = pii.sanitise(read_table(spark, sf_dir, "documents"))

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", lit(kind), span.start, span.end)
        )

    def concat_spans(kinds: tuple[str, ...]) -> Column:
        return concat_ws(",", *map(format_spans, kinds))

    return sanitised.select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.IDENTIFIER_KINDS
        ),
        sha2(concat_spans(pii.IDENTIFIER_KINDS), 256).alias("base_sha256"),
        concat_spans(pii.IDENTIFIER_KINDS + pii.TERM_KINDS).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    documents = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(
        documents, training_labels(spark, sf_dir), TOXICITY_THRESHOLD
    )
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "threshold", "flagged"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the documents labelled good."""
    documents = read_table(spark, sf_dir, "documents")
    return score_quality(documents, trusted_documents(spark, sf_dir)).select(
        _prediction_columns(QUALITY_THRESHOLD)
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence, comma-separated licence families and notices as JSON."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.withColumns(
        {"families": array_join("families", ","), "notices": to_json("notices")}
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose template recurs across documents, from each text."""
    cleaned = drop_recurring_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", size("dropped").alias("n_dropped"), "text"
    )


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product, using every 100th embedding as a query."""
    weights = quantise(col("embedding"), WEIGHT_SCALE).alias("weights")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", weights)
    return top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k=10)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at an 85% shingle similarity threshold."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilaritySettings(percent=85)
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(get_tokenizer_path(MULTILINGUAL_RANKS))
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents"), vocabulary, decode_again=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_manifest(read_table(spark, sf_dir, "documents"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise source divergence by language and each source's 10 most overrepresented terms."""
    return audit_sources(read_table(spark, sf_dir, "documents"))


def trie_manifest(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the conversations that end at it."""
    nodes = trie.nodes.join(hash_terminal_ids(trie.endings), "node", "left").drop(
        "node", "parent"
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed pieces of ``documents``, with token ids replaced by a checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(get_tokenizer_path(TRAINING_TOKENIZER))
    pieces = packing.split_into_pieces(documents, vocabulary, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training split of the labels. A quarter is held out for evaluation."""
    return read_table(spark, sf_dir, "labels").filter(~_is_held_out())


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training labels that mark a document as good quality."""
    return training_labels(spark, sf_dir).filter(col("quality") == 1)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(Dataset(spark, sf_dir).path(name))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), _is_held_out().alias("held_out"), col("score"), predicted]
