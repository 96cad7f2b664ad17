"""Queries that run each operator on a data directory's full tables with production parameters."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
)

from cartledger.llm.documents import literal_table
from cartledger.llm.exact_dedup import mark_duplicates
from cartledger.llm.language_model import fit_language_model
from cartledger.llm.minhash import MinHashScheme
from cartledger.llm.near_dedup import mark_near_duplicates
from cartledger.llm.packing import pack_documents
from cartledger.llm.piece_encoding import encode_pieces
from cartledger.llm.quality import fit_log_ratios, score_quality
from cartledger.llm.repeats import find_duplicate_spans
from cartledger.llm.token_counts import count_tokens, read_vocabulary
from cartledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# URL filter rules for the crawl: (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labeled high-quality and non-toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter((col("quality") == 1) & (col("toxic") == 0)).select("doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the corpus."""
    is_training = crc32(col("doc_id").cast("string")) % 10 != 0
    return fit_language_model(documents(spark, data_dir), is_training).scores()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's removed and retained text after deduplicating 400-byte spans."""
    zero = lit(0).cast("long")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return find_duplicate_spans(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text.

    ``span_bytes`` is the maximum end offset of the piece spans in the original text.
    """
    model_path = _tokenizer_file(tokenizer_dir, PIECE_MODEL)
    return encode_pieces(
        documents(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(array_max("ends"), lit(0)).cast("long").alias("span_bytes"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization."""
    vocabulary = read_vocabulary(_tokenizer_file(tokenizer_dir, PIECE_MODEL))
    return count_tokens(documents(spark, data_dir), vocabulary)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    marked = mark_duplicates(documents(spark, data_dir))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its checksum."""
    return training_sequences(documents(spark, data_dir), tokenizer_dir).drop("tokens")


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into sequences of up to 2048 tokens. Each is one chunk, so ``offset`` is 0."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, word_by_word=True
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "tokens",
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, score against the trusted set, and filter result."""
    docs = documents(spark, data_dir)
    return score_quality(
        docs, fit_log_ratios(docs, trusted_ids(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 85% similarity threshold."""
    return mark_near_duplicates(
        documents(spark, data_dir), MinHashScheme(similarity=0.85)
    )


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the URL rule that matched."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = literal_table(spark, URL_RULES, ("host", "path", "verdict"))
    return apply_url_rules(pages, rules).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def _tokenizer_file(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
