"""Prepare raw documents for training: filter toxic content, deduplicate, redact secrets, mix, and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All stages except the last preserve the input columns. Null and empty texts are filtered like any other, with a
word count of zero. Long texts are never truncated. Deduplication keeps one copy of duplicate rows, and the
document with the smallest id among near duplicates. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm.bpe import BytePairCodec
from revmart.llm.mixing import mix
from revmart.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    training_labels,
)
from revmart.llm.secrets import SecretScanner, labelled_samples
from revmart.llm.simhash import drop_near_duplicates
from revmart.llm.toxicity import ToxicityClassifier
from revmart.session import build_session, resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it scores as toxic."""
    classifier = ToxicityClassifier.fit(docs, training_labels(spark, sf_dir, "toxic"))
    return docs.where(classifier.score("text") < TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``."""
    redacted_df = docs.withColumn(
        "text", SecretScanner.fit(labelled_samples(docs)).redact("text")
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, roughly preserving the total word count. Each document appears 0 to 3 times."""
    return mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids and flag whether decoding reproduces the text."""
    codec = BytePairCodec()
    encoded_df = docs.select(
        "doc_id", "lang", "source", "text", codec.encode("text").alias("token_ids")
    )
    is_lossless = codec.decode("token_ids") == F.coalesce("text", F.lit(""))
    result_df = encoded_df.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "lossless": is_lossless}
    )
    return result_df.drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to a new subfolder of ``output_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
