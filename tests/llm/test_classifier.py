from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartferry.llm import jobs
from cartferry.llm.classifier import fit_quality_model, with_quality_scores
from cartferry.llm.network import Network, fit_temperature, sigmoid
from cartferry.llm.random_indexing import DIMENSIONS, learn_word_vectors
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    create_documents_df,
    prose,
)


def test_classifies_held_out_documents_accurately(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    scored_df = jobs.quality_scores(spark, corpus).join(
        jobs.read_corpus(spark, corpus, "labels"), "doc_id"
    )
    labels, predictions, scores = np.array(
        collect_sorted_rows(
            scored_df.filter("held_out"), "quality", "predicted", "score"
        )
    ).T
    assert (
        min((predictions[labels == label] == label).mean() for label in (0, 1)) > 0.93
    )
    assert np.mean((scores - labels) ** 2) < 0.015


def test_scores_ignore_held_out_labels_metadata_and_row_order(spark, make_corpus):
    texts = [prose(seed) if seed % 2 else prose(seed).upper() for seed in range(40)] + [
        prose(1)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    baseline = collect_sorted_rows(
        jobs.quality_scores(
            spark, make_corpus(documents=make_document_rows(texts), labels=labels)
        )
    )
    flipped_labels = [(doc_id, label ^ baseline[doc_id][1]) for doc_id, label in labels]
    relabelled_corpus = make_corpus(
        documents=make_document_rows(texts, "xx", None)[::-1], labels=flipped_labels
    )
    assert flipped_labels != labels
    assert (
        collect_sorted_rows(jobs.quality_scores(spark, relabelled_corpus)) == baseline
    )
    assert baseline[1][2] == baseline[40][2]


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    labels_df = create_df(
        spark, CORPUS_SCHEMAS["labels"], [(1, None), (None, 1), (2, 7), (99, 0)]
    )
    assert set(
        collect_sorted_rows(
            with_quality_scores(docs, fit_quality_model(docs, labels_df)),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark,
        ["my old cat sleeps here", "my old dog sleeps here", "two red cars drive fast"],
    )
    vectors = learn_word_vectors(docs.coalesce(1))
    cat, dog, cars = vectors.pool(pa.array(["cat", "dog", "cars"]))[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ cars < 0.7
    assert np.array_equal(
        learn_word_vectors(docs.repartition(3, F.col("doc_id"))).by_dimension,
        vectors.by_dimension,
    )


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = Network.fit(inputs[:2000], targets[:2000])
    assert (
        (network.probabilities(inputs[2000:]) >= 0.5) == targets[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
