"""Validate the reports on the sample tables against reference implementations and held-out labels."""

import hashlib
import html
import os
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from revmart.llm import queries
from revmart.llm.bpe import DEFAULT_VOCABULARY
from revmart.llm.toxicity import ToxicityClassifier
from revmart.sql_definitions import sql_definition
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpus import write_corpus
from tests.llm.test_secrets import spans_by_hand
from tests.llm.test_simhash import simhash_by_hand

LEADING_COLUMNS = {
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.training_shards: "slot:bigint,sequence_id:bigint,n_tokens:int,doc_ids:array<bigint>,shard:int",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.embedding_groups: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.benchmark_search: "item_id:bigint,rank:int,doc_id:bigint,score:bigint",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        doc_id: text or ""
        for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    }


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_report_with_expected_schema(spark, tmp_path, query):
    report = query(spark, write_corpus(tmp_path, [], []))
    assert report.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert report.collect() == []


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (d, len(ids[d]), sha256(",".join(map(str, ids[d]))), sha256(text))
        for d, text in texts.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_fingerprints_are_hex_encoded(spark, data_dir, texts):
    expected = [
        (doc_id, f"{simhash_by_hand(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert_rows(queries.simhash_groups(spark, data_dir).drop("component_id"), expected)


def test_secret_counts_and_digests(spark, data_dir, texts):
    report = queries.secret_scan(spark, data_dir).collect()
    assert len(report) == len(texts) and any("random" in row.spans for row in report)
    for row in report:
        spans = spans_by_hand(texts[row.doc_id], whole_matches=True)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [*counts, sha256(",".join(formatted_spans))]
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_page_texts_extracts_article_blocks(spark, data_dir):
    expected = []
    for page_id, url, page_html in read_table_rows(data_dir, "pages"):
        blocks = map(
            html.unescape,
            re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page_html)[0]),
        )
        text = "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        expected.append((page_id, url, text, len(text)))
    assert_rows(
        queries.page_texts(spark, data_dir).drop("path", "by_consensus"), expected
    )


def test_benchmark_search_matches_brute_force_sql(spark, data_dir):
    assert assert_matches_sql(
        queries.benchmark_search(spark, data_dir),
        data_dir,
        sql_definition("benchmark_search"),
    )


def test_long_concatenation_of_clean_documents_is_not_toxic(
    spark, evaluate, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    docs = queries.read_table(spark, data_dir, "documents")
    labels = queries.training_labels(spark, data_dir, "toxic")
    score = ToxicityClassifier.fit(docs, labels).score("text")
    held_out_ids = [
        doc_id
        for doc_id, _, toxic in read_table_rows(data_dir, "labels")
        if assign_fold(doc_id, 5) == 0 and not toxic
    ]
    long_text = "\n".join(
        row.text
        for row in docs.where(docs.doc_id.isin(held_out_ids) & (score < 0.5)).collect()
    )
    assert (
        len(long_text) > 1_700_000
        and evaluate(score, [(long_text * 2)[:2_000_000]])[0] < 0.5
    )


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    languages = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_table_rows(data_dir, "documents")
        if assign_fold(doc_id, 3) == 1
    }
    predictions = collect_rows(
        queries.document_languages(spark, data_dir).where("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert len(predictions) == len(languages)
    assert len(predictions.keys() & languages.items()) >= 0.98 * len(languages)


@pytest.mark.parametrize(
    ("query", "column", "accuracy"),
    [(queries.quality_scores, 1, 0.95), (queries.toxicity_scores, 2, 0.92)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, query, column, accuracy
):
    labels = read_table_rows(data_dir, "labels")
    test_labels = {row[0]: row[column] for row in labels if assign_fold(row[0], 5) == 0}
    report = {row.doc_id: row for row in query(spark, data_dir).collect()}
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0) for doc_id, row in report.items()
    )
    assert sum(
        report[doc_id].predicted == label for doc_id, label in test_labels.items()
    ) >= accuracy * len(test_labels)

    flipped_labels = [
        (d, 1 - good, 1 - toxic) if d in test_labels else (d, good, toxic)
        for d, good, toxic in labels
    ]
    text_only_docs = [
        (doc_id, text, None, None)
        for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    ]
    rerun_scores = {
        row.doc_id: row.score
        for row in query(
            spark, write_corpus(tmp_path, text_only_docs, flipped_labels)
        ).collect()
    }
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in report.items()}, abs=1e-9
    )
