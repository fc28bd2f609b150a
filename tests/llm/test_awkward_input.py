"""Test that all operators and stages handle nulls, duplicates, long texts, empty tables and passthrough columns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from cartferry.llm import jobs, quality_rules
from cartferry.llm.classifier import fit_quality_model, with_quality_scores
from cartferry.llm.decontamination import with_leaks
from cartferry.llm.licenses import scan_licenses
from cartferry.llm.line_templates import drop_recurring_lines
from cartferry.llm.sharding import assign_shards
from cartferry.llm.simhash import with_fingerprints
from cartferry.llm.tokens.automaton import load_automaton
from cartferry.llm.tokens.counting import count_tokens
from cartferry.llm.tokens.encoding import encode_and_decode
from cartferry.llm.url_filters import apply_url_rules
from tests.helpers import collect_multiset, create_df, collect_sorted_rows
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    write_corpus,
)

BENCHMARK_ITEM = prose(99, 30)
LONG_TEXT_WORD_COUNT = 250_000
LONG_TEXT = f"{prose(1, LONG_TEXT_WORD_COUNT)} MIT license {BENCHMARK_ITEM}"
ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    (None, None, None, None, None),
    (None, prose(2), None, "web", None),
    *[(50, prose(3), "en", None, 0)] * 2,
    (50, prose(4), "en", "web", 0),
    (60, LONG_TEXT, "en", "web", 0),
]
# Column names that the operators use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = "row group document leaf lines dropped first spread count query _salt _hash _working_0 a.b".split()


def judge_quality(docs: DataFrame) -> DataFrame:
    counts_df = quality_rules.with_counts(docs)
    return quality_rules.apply_thresholds(
        counts_df, quality_rules.fit_thresholds(counts_df)
    )


def classify(docs: DataFrame) -> DataFrame:
    labels_df = create_df(
        docs.sparkSession,
        CORPUS_SCHEMAS["labels"],
        [(0, 0), (50, 1), (50, 0), (60, 1), (None, None)],
    )
    return with_quality_scores(docs, fit_quality_model(docs, labels_df))


def find_leaks(docs: DataFrame) -> DataFrame:
    return with_leaks(
        docs,
        create_df(
            docs.sparkSession, CORPUS_SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]
        ),
    )


# Each entry is (operator, an output column, a SQL predicate verifying that the long text was fully processed).
OPERATORS = {
    "quality rules": (
        judge_quality,
        "n_words",
        f"n_words = {LONG_TEXT_WORD_COUNT + 32} and kept",
    ),
    "licenses": (
        scan_licenses,
        "licenses",
        f"detections[0].first_word = {LONG_TEXT_WORD_COUNT}",
    ),
    "encoding": (
        lambda docs: encode_and_decode(docs, load_automaton()),
        "decoded",
        "decoded = text",
    ),
    "sharding": (lambda docs: assign_shards(docs, 4), "shard", "shard < 4"),
    "token counts": (
        lambda docs: count_tokens(docs, load_automaton()),
        "n_tokens",
        f"n_tokens > {LONG_TEXT_WORD_COUNT}",
    ),
    "classifier": (classify, "score", "score > 0.5"),
    "fingerprints": (with_fingerprints, "fingerprint", "fingerprint != 0"),
    "line templates": (
        drop_recurring_lines,
        "n_lines",
        f"n_lines = {len(LONG_TEXT.splitlines())}",
    ),
    "url filters": (
        lambda docs: apply_url_rules(docs, url_column="text"),
        "verdict",
        "verdict = 'allow'",
    ),
    "decontamination": (find_leaks, "leaks", "contaminated"),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=ROWS,
        benchmark=[(1, BENCHMARK_ITEM), (None, None)],
    )


def with_passthrough_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("foreign") for name in (*PASSTHROUGH_COLUMNS, *extra_columns)}
    )


def collect_passthrough_values(df: DataFrame) -> set[tuple]:
    return set(collect_sorted_rows(df, *(f"`{name}`" for name in PASSTHROUGH_COLUMNS)))


@pytest.mark.parametrize(
    ("operator", "result", "long_text_done"), OPERATORS.values(), ids=OPERATORS
)
def test_operator_processes_all_rows_and_preserves_other_columns(
    spark, corpus, operator, result, long_text_done
):
    docs = with_passthrough_columns(jobs.read_corpus(spark, corpus), result.upper())
    output_df = operator(docs).cache()
    assert collect_multiset(
        output_df.select("doc_id", "text", "lang", "source", "n_chars")
    ) == Counter(ROWS)
    assert collect_passthrough_values(output_df) == {
        ("foreign",) * len(PASSTHROUGH_COLUMNS)
    }
    assert output_df.filter(
        F.isnull(result) | (F.col(result).cast("string") == "foreign")
    ).isEmpty()
    assert output_df.filter(f"doc_id = 60 and {long_text_done}").count() == 1
    output_df.unpersist()


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("quality_rules", [None, 50, 50, 50, 60]),
        ("line_dedup", [None, None, *range(10), 50, 50, 50, 60]),
        ("simhash_near_dedup", [None, 0, *range(4, 10), 50, 50, 60]),
        ("benchmark_decontamination", [None, None, *range(10), 50, 50, 50]),
        ("bpe_encoding", [None, None, *range(10), 50, 50, 50, 60]),
    ],
)
def test_stage_keeps_expected_rows_and_preserves_other_columns(
    spark, corpus, name, remaining
):
    operator_columns = (
        "kept",
        "n_words",
        "n_lines",
        "dropped_lines",
        "fingerprint",
        "contaminated",
        "decoded",
    )
    docs = with_passthrough_columns(jobs.read_corpus(spark, corpus), *operator_columns)
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    assert collect_sorted_rows(output_df, "doc_id", *operator_columns) == [
        (doc_id, *["foreign"] * len(operator_columns)) for doc_id in remaining
    ]
    assert collect_passthrough_values(output_df) == {
        ("foreign",) * len(PASSTHROUGH_COLUMNS)
    }
    assert name == "bpe_encoding" or output_df.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, make_corpus, job):
    assert job(spark, make_corpus()).collect() == []


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    docs = spark.range(1).select(F.lit(b"caf\xe9 \xff").cast("string").alias("text"))
    assert collect_sorted_rows(
        encode_and_decode(docs, load_automaton()), "decoded"
    ) == [("caf\ufffd \ufffd",)]
