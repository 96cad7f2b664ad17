"""Build training sequences from raw documents: filter, deduplicate, then pack.

    spark-submit --py-files cartledger.zip --conf spark.checkpoint.dir=SHARED_FOLDER \\
        corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session,
the previous stage's output and the data folder. All stages but the last preserve their input
columns, including extra ones. Every stage handles empty input and nulls in any column.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartledger.llm.exact_dedup import drop_exact_duplicates
from cartledger.llm.near_dedup import drop_near_duplicates
from cartledger.llm.quality import drop_low_quality, fit_log_ratios
from cartledger.llm.queries import documents, training_sequences, trusted_ids
from cartledger.llm.repeats import remove_duplicate_spans
from cartledger.llm.tasks import stored
from cartledger.session import build_session

# About 50 short words, including spaces. Duplicate spans this long are unlikely to occur by chance.
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or unlike the trusted set."""
    return drop_low_quality(docs, fit_log_ratios(docs, trusted_ids(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including duplicate rows, keeping one row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts sharing 80% of their 5-word shingles, keeping one row with the smallest ID."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long span that occurs more than once and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty.
    """
    deduplicated = remove_duplicate_spans(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and split it into sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to shared storage and reading it back."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    run(build_session(), args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
