"""Document quality scoring with pooled random-indexing vectors and a small calibrated neural network.

The word vectors are trained unsupervised on all texts. The network is fitted to a bounded sample of the
labelled documents. A score depends only on the text, and scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.columns import sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.llm.network import Network
from cartferry.llm.random_indexing import (
    POOLED_DIMENSIONS,
    WordVectors,
    learn_word_vectors,
)

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        # Round off floating-point noise, which can depend on a text's row position in a matrix product.
        return {"score": self.network.probabilities(self.vectors.pool(texts)).round(9)}


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a binary quality classifier on at most ``max_examples`` documents, sampled by id hash.

    Null ids and labels other than 0 or 1 are ignored, and multiple labels for one id are averaged. Duplicate rows
    count once. If there are no labelled documents, every score is 0.5.
    """
    vectors = learn_word_vectors(docs_df, text_column)
    label = F.col(label_column).cast("double")
    valid_labels_df = labels_df.filter(F.isnotnull(id_column) & label.isin(0, 1))
    targets_df = valid_labels_df.groupBy(F.col(id_column).alias("id")).agg(
        F.avg(label).alias("target")
    )
    sample_df = F.broadcast(targets_df.orderBy(F.xxhash64("id")).limit(max_examples))
    texts_df = docs_df.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).join(sample_df, "id")
    pooled_df = with_kernel_columns(
        texts_df,
        sanitize_text("text"),
        lambda batch: {"vector": list(vectors.pool(batch))},
        "vector array<double>",
    )
    deduplicated_df = pooled_df.select("id", "target", "vector").distinct()
    examples = (
        deduplicated_df.orderBy(F.xxhash64("id", "vector"))
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_DIMENSIONS)
    )
    return QualityModel(vectors, Network.fit(features, examples["target"].to_numpy()))


def with_quality_scores(
    docs_df: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Null and blank texts get the score of the zero vector. Texts of any length are pooled without truncation.
    """
    scored_df = with_kernel_columns(
        docs_df, sanitize_text(text_column), model, "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
