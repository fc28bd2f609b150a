from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartferry.llm.tokens.automaton import load_automaton
from cartferry.llm.tokens.encoding import decode
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_document_rows, prose


def test_applies_all_stages_and_preserves_clean_documents(spark_at_scale, make_corpus):
    clean_texts = list(map(prose, range(20)))
    benchmark_item = prose(100, 40)
    bodies = list(map(prose, range(20, 26)))
    texts_with_footer = [
        f"{body}\nPage {page_number} of the made-up archive"
        for page_number, body in enumerate(bodies)
    ]
    low_quality_texts = [
        None,
        "too short",
        "spam " * 50,
        prose(30).replace(" ", " $$$ "),
    ]
    duplicates = [
        clean_texts[0],
        clean_texts[1].lower(),
        f"{bodies[2]}\nPage 77 of the made-up archive",
    ]
    texts = [
        *clean_texts,
        *texts_with_footer,
        *low_quality_texts,
        *duplicates,
        f"{prose(31)} {benchmark_item}",
    ]
    corpus = make_corpus(
        documents=make_document_rows(texts), benchmark=[(1, benchmark_item)]
    )

    decoded_df = decode(corpus_pipeline.run(spark_at_scale, corpus), load_automaton())
    expected = [
        (doc_id, text, len(text), True)
        for doc_id, text in enumerate([*clean_texts, texts_with_footer[0], *bodies[1:]])
    ]
    assert (
        collect_sorted_rows(decoded_df, "doc_id", "decoded", "n_chars", "round_trips")
        == expected
    )


def test_resumes_interrupted_run_after_last_completed_stage(
    spark, make_corpus, target, monkeypatch, capsys
):
    def make_filter_stage(condition):
        return lambda spark, docs, corpus: docs.filter(condition)

    corpus = make_corpus(documents=make_document_rows("abcd"))
    failing_stage = make_filter_stage(F.isnull(F.raise_error("interrupted")))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id > 0")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, corpus, target)
    assert not Path(target, "second").exists()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id < 3"))],
    )
    with pytest.raises(FileExistsError, match="earlier run"):
        corpus_pipeline.run(spark, corpus, target)
    capsys.readouterr()
    corpus_pipeline.main(["--corpus", corpus, "--target", target, "--resume"])
    assert capsys.readouterr().out == "first 3\nsecond 2\n"
    assert collect_sorted_rows(spark.read.parquet(f"{target}/second"), "text") == [
        ("b",),
        ("c",),
    ]


def test_resume_fails_when_upstream_stage_output_is_missing(spark, make_corpus, target):
    Path(target, "line_dedup").mkdir(parents=True)
    with pytest.raises(ValueError, match="lacks a stage"):
        corpus_pipeline.run(spark, make_corpus(), target, resume=True)
