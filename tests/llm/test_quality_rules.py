from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartferry.llm import jobs, quantiles
from cartferry.llm.quality_rules import (
    apply_thresholds,
    filter_by_quality,
    fit_thresholds,
    with_counts,
)
from tests.helpers import (
    collect_multiset,
    create_df,
    max_partition_fraction,
    collect_sorted_rows,
)
from tests.llm.corpora import CORPUS_SCHEMAS, EDGE_CASE_TEXTS, make_document_rows, prose


def plain_counts(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_counts_match_reference_implementation(spark, make_corpus, sample_texts):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "é\n"], [6, 3, 1], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *sample_texts, *repetitive_texts]
    report_df = jobs.quality_verdicts(
        spark, make_corpus(documents=make_document_rows(texts))
    )
    assert [row[1:7] for row in collect_sorted_rows(report_df)] == list(
        map(plain_counts, texts)
    )
    assert report_df.filter("base_failed and kept").isEmpty()


def test_repetition_and_word_count_thresholds_are_inclusive(spark):
    repeated_prefix = "a b c d e a b c d e "
    rows = [
        (1, repeated_prefix + prose(1, 40)),
        (2, repeated_prefix + prose(1, 39)),
        (3, prose(1, 10)),
        (4, prose(1, 9)),
    ]
    counts_df = with_counts(create_df(spark, "id int, text string", rows))
    assert collect_sorted_rows(counts_df, "id", "base_failed") == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
    ]


def test_thresholds_apply_per_group_with_fallback_to_parent_group(spark):
    def make_code_text(seed: int) -> str:
        return prose(seed).replace(" ", " # ")

    baseline_rows = [(seed, prose(seed), "en", "web", 0) for seed in range(10, 410)]
    baseline_rows += [
        (seed, make_code_text(seed), None, "code", 0) for seed in range(500, 560)
    ]
    group_keys = [
        ("en", "web"),
        (None, "code"),
        (None, "rare"),
        ("en", None),
        ("xx", "code"),
    ]
    probe_rows = [
        (doc_id, make_code_text(0), *group_key, 0)
        for doc_id, group_key in enumerate(group_keys)
    ]
    filtered_df = filter_by_quality(
        create_df(spark, CORPUS_SCHEMAS["documents"], baseline_rows + probe_rows)
    )
    assert collect_multiset(filtered_df) == Counter(
        [*baseline_rows, probe_rows[1], probe_rows[2]]
    )


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(size=4001)
    df = create_df(
        spark,
        "part int, value double",
        [(i % 7, value) for i, value in enumerate(values.tolist())],
    )
    merged_df = quantiles.merge_sketches(
        quantiles.build_sketches(df, ["part"], "value"), []
    )
    assert collect_multiset(merged_df) == collect_multiset(
        quantiles.build_sketches(df.repartition(3), [], "value")
    )
    [(count, estimates)] = quantiles.estimate_quantiles(
        merged_df, [], [0.01, 0.25, 0.75]
    ).collect()
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, [0.01, 0.25, 0.75]), rel=quantiles.RELATIVE_ERROR
    )


def test_threshold_join_avoids_skew_when_broadcast_is_disabled(spark_at_scale):
    texts = [prose(seed, 20 + seed % 50) for seed in range(600)]
    counts_df = with_counts(
        create_df(
            spark_at_scale, CORPUS_SCHEMAS["documents"], make_document_rows(texts)
        )
    )
    assert (
        max_partition_fraction(apply_thresholds(counts_df, fit_thresholds(counts_df)))
        < 0.6
    )


def test_drops_labelled_low_quality_documents_and_keeps_clean_ones(spark, data_dir):
    corpus = str(data_dir / "sf0.01")
    verdicts_df = jobs.quality_verdicts(spark, corpus).join(
        jobs.read_corpus(spark, corpus, "labels"), "doc_id"
    )
    retention_by_label = dict(
        verdicts_df.filter("not base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert retention_by_label[0] < 0.1 and retention_by_label[1] > 0.98
