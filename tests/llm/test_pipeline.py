"""End-to-end tests for the corpus pipeline, using synthetic documents and a fake password."""

import random
from collections import Counter

import corpus_pipeline
from revmart.llm.bpe import BytePairCodec
from tests.comparison import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    insert_insults,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_secrets import SEPARATOR_LINES

_rng = random.Random(1)
CLEAN = {i: prose(_rng, 200) for i in range(120)}
TOXIC = {200 + i: insert_insults(_rng, prose(_rng, 200)) for i in range(40)}
DUPLICATES = {300: CLEAN[3], 301: CLEAN[3].upper(), 302: CLEAN[4].replace(" ", "  ")}
WITH_SECRETS = {400: f"{prose(_rng, 50)} password: hunter22 {prose(_rng, 50)}"}
EDGE_CASES = {500 + i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
DOCS = [
    (d, text, "aa", ["a", "b", None][d % 3])
    for d, text in (CLEAN | TOXIC | DUPLICATES | WITH_SECRETS | EDGE_CASES).items()
]
LABELS = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC if doc_id % 4]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*DOCS, DOCS[0]], LABELS)
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )

    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)
    assert {row.doc_id for row in non_toxic} == {
        *CLEAN,
        *DUPLICATES,
        *WITH_SECRETS,
        *EDGE_CASES,
    }
    assert sorted(row.doc_id for row in deduplicated) == [
        *CLEAN,
        *WITH_SECRETS,
        500,
        *range(504, 500 + len(EDGE_CASES)),
    ]
    (changed,) = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated)
    assert (changed.text, changed.n_chars) == (
        WITH_SECRETS[400].replace("hunter22", "[SECRET]"),
        len(changed.text),
    )

    assert set(mixed) <= set(redacted)
    word_counts = Counter(row.source for row in mixed for _ in (row.text or "").split())
    assert [
        round(6 * word_counts[source] / word_counts.total())
        for source in ("a", "b", None)
    ] == [1, 2, 3]
    assert collect_rows(tokens_df, "doc_id", "lossless") == Counter(
        (row.doc_id, True) for row in mixed
    )


def test_long_clean_document_with_separator_lines_is_unchanged(spark, tmp_path):
    long_text = "".join(f"{prose(_rng, 12_000)}\n{line}\n" for line in SEPARATOR_LINES)
    docs = [
        (doc_id, text, "aa", "a")
        for doc_id, text in (CLEAN | TOXIC | {600: long_text}).items()
    ]
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, docs, LABELS)).where(
        "doc_id = 600"
    )
    assert len(long_text) > 900_000
    assert [
        text
        for (text,) in tokens_df.select(BytePairCodec().decode("token_ids")).collect()
    ] == [long_text]


def test_stages_preserve_extra_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*DOCS[:9], (None, "no id", None, None)], [])
    docs_df = input_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert not docs_df.isEmpty()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
