"""Queries that apply the operators to a directory of Parquet tables. Most return one result row per input row.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of them, ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
Long outputs are reported as SHA-256 digests so that runs can be compared cheaply. Labels of documents marked
``held_out`` are never used for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm.bpe import BytePairCodec
from revmart.llm.embeddings import near_duplicate_vectors
from revmart.llm.extraction import extract_main_text
from revmart.llm.language import LanguageIdentifier
from revmart.llm.mixing import plan_mix
from revmart.llm.quality import QualityClassifier, document_statistics
from revmart.llm.search import ranked_search
from revmart.llm.secrets import RULES, SecretScanner, labelled_samples
from revmart.llm.shards import write_shards
from revmart.llm.simhash import near_duplicate_groups
from revmart.llm.toxicity import ToxicityClassifier
from revmart.operators.frames import materialize
from revmart.session import resolve_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return one column of ``labels`` as (doc_id, label), excluding the 20% holdout set."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.where(~_is_label_holdout()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document adds to a mix, cycling weights 1, 2, 3 over the sources in name order."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop(
        "key"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(vocabulary)
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with per-kind counts and a digest of the rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs_df = read_table(spark, data_dir, "documents")
    kinds = [rule.kind for rule in RULES]
    scanner = SecretScanner.fit(labelled_samples(docs_df))
    scanned_df = docs_df.select(
        "doc_id", scanner.spans("text", whole_matches=True).alias("found")
    )
    return scanned_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled shards of 2,048-token sequences and return an index of sequence locations."""
    docs_df = read_table(spark, data_dir, "documents")
    return write_shards(
        docs_df, resolve_output_folder(spark, output_dir), BytePairCodec(vocabulary)
    ).index(spark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label at ``TOXICITY_THRESHOLD``."""
    docs_df = read_table(spark, data_dir, "documents")
    classifier = ToxicityClassifier.fit(
        docs_df, training_labels(spark, data_dir, "toxic")
    )
    return _with_predictions(docs_df, classifier.score("text"), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and all detected languages, training on two thirds of the documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = _fold_id(3) == 1
    prediction = LanguageIdentifier.fit(docs_df.where(~is_holdout)).identify("text")
    return docs_df.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("verdict")
    ).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "array_join(map_keys(verdict.shares), ',') AS languages",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at ``QUALITY_THRESHOLD``."""
    docs_df = read_table(spark, data_dir, "documents")
    stats_df = materialize(
        docs_df.select("doc_id", document_statistics("text").alias("statistics"))
    )
    classifier = QualityClassifier.fit(
        stats_df.join(training_labels(spark, data_dir, "quality"), "doc_id")
    )
    return _with_predictions(
        stats_df, classifier.score("statistics"), QUALITY_THRESHOLD
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.95 and the first member of its group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length and the path of the container it was extracted from."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, which are the most likely sources of contamination."""
    return ranked_search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_label_holdout() -> Column:
    return _fold_id(5) == 0


def _with_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = df.select(
        "doc_id", _is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
