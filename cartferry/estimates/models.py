"""Impute missing binary flags with classifiers trained on the labelled rows.

A row's ``role`` is ``unknown`` if its flag is neither 0 nor 1. Labelled rows whose id is divisible by five are
held out as ``test`` and the rest are ``train``. The model is fitted on the training rows only and scores every
row. The predictions are persisted, and ``<table>_error`` compares their mean squared error on the test set
with that of a baseline that always predicts the training mean.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import first_matching_label
from cartferry.operators.layout import map_columns
from cartferry.plans.scope import is_migrated
from cartferry.runtime import materialize
from cartferry.sources.legacy import COMMENTS, COUPONS, Source, read_table
from cartferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COUPON_USE = "coupon_use_estimates"
COMMENT_VISIBILITY = "comment_visibility_estimates"

TEST_SPLIT_BUCKETS = 5
NUM_HASH_FEATURES = 1 << 16


@dataclass(frozen=True)
class FlagModel:
    """A classifier for one binary flag. ``encode`` builds the ``features`` column from the ``inputs`` columns."""

    flag: str
    inputs: dict[str, Column]
    encode: Callable[[DataFrame], DataFrame]
    classifier: ProbabilisticClassifier
    untrained_answer: float

    def estimate(self, df: DataFrame) -> DataFrame:
        """Fit the model and return ``id``, ``role``, ``label`` and ``estimate``, the probability that the flag is 1."""
        label = F.when(F.col(self.flag).isin(0, 1), F.col(self.flag))
        is_held_out = F.col("id") % TEST_SPLIT_BUCKETS == 0
        role = first_matching_label(
            {"unknown": label.isNull(), "test": is_held_out, "train": F.lit(True)}
        )
        examples_df = map_columns(df, id="id", role=role, label=label, **self.inputs)
        # Aggregate duplicate examples into weighted rows, and materialize them to avoid a rescan on every training pass.
        weighted_df = (
            examples_df.filter(F.col("role") == "train")
            .groupBy(*self.inputs, "label")
            .count()
        )
        train_df = materialize(
            self.encode(weighted_df).select("features", "label", "count")
        )
        [(min_label, max_label)] = train_df.agg(
            F.min("label"), F.max("label")
        ).collect()
        if min_label == max_label:
            probability = F.lit(
                self.untrained_answer if min_label is None else float(min_label)
            )
            return examples_df.select(
                "id", "role", "label", probability.alias("estimate")
            )
        model = self.classifier.setWeightCol("count").fit(train_df)
        _drop_training_summary(model, df.sparkSession)
        probability = vector_to_array(F.col("probability"))[1]
        return model.transform(self.encode(examples_df)).select(
            "id", "role", "label", probability.alias("estimate")
        )


def _drop_training_summary(model: Model, spark: SparkSession) -> None:
    """Drop the summary: it references the session, which Spark 4.1 cannot serialize after running an Observation."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def compute_holdout_error(
    predictions_df: DataFrame, probability_column: str
) -> DataFrame:
    """Return one row with the train and test row counts and the test MSE of the model and the baseline."""
    label = F.col("label")
    is_train = F.col("role") == "train"
    is_test = F.col("role") == "test"
    train_mean = F.avg(F.when(is_train, label))
    test_mean = F.avg(F.when(is_test, label))
    return predictions_df.agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, (F.col(probability_column) - label) ** 2)).alias(
            "model_error"
        ),
        (test_mean * (1 - train_mean) ** 2 + (1 - test_mean) * train_mean**2).alias(
            "baseline_error"
        ),
    )


def _publish(
    target: Warehouse, name: str, predictions_df: DataFrame, probability_column: str
) -> DataFrame:
    with target.commit() as commit:
        commit.replace(name, predictions_df)
        commit.replace(
            f"{name}_error",
            compute_holdout_error(commit.read(name), probability_column),
        )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, target.read(f"{name}_error").first().asDict())
    return target.read(name)


def learn_coupon_use(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict whether each issued coupon was redeemed, since the migration defaults unknown flags to used.

    A shallow decision tree is trained on redemption signals: whether the row has an order id, and whether it
    was updated during the coupon's validity period.
    """
    updated_at = F.col("updated_at")
    features = {
        "names_order": F.zeroifnull("order_id") != 0,
        "was_updated": updated_at > F.col("created_at"),
        "updated_while_valid": updated_at.between(
            F.col("coupon_start"), F.col("coupon_end")
        ),
    }
    feature_array = F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.5)) for name in features)
    )
    model = FlagModel(
        flag="is_used",
        inputs=features,
        encode=lambda df: df.withColumn("features", array_to_vector(feature_array)),
        classifier=DecisionTreeClassifier(
            maxDepth=len(features), minWeightFractionPerNode=0.01, seed=0
        ),
        untrained_answer=1.0,
    )
    issued_df = read_table(spark, source, COUPONS).filter(is_migrated(COUPONS))
    predictions_df = model.estimate(issued_df).withColumnsRenamed(
        {"id": "coupon_id", "estimate": "p_used"}
    )
    return _publish(Warehouse(spark, target), COUPON_USE, predictions_df, "p_used")


def learn_comment_visibility(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Predict comment visibility from moderation decisions, and impute the required status where the flag is missing.

    A logistic regression is trained on ``is_like`` and the character bigrams of the full text, so words need not
    be space-delimited. An unlabelled comment is hidden if its predicted probability is at least 0.5.
    """
    model = FlagModel(
        flag="disabled",
        inputs={"text": F.coalesce("content", F.lit("")), "is_like": F.col("is_like")},
        encode=_hash_terms,
        classifier=LogisticRegression(maxIter=10, regParam=0.1),
        untrained_answer=0.0,
    )
    is_hidden = F.coalesce(F.col("label") == 1, F.col("p_hidden") >= 0.5)
    predictions_df = (
        model.estimate(read_table(spark, source, COMMENTS))
        .withColumnsRenamed({"id": "comment_id", "estimate": "p_hidden"})
        .withColumn("status", (~is_hidden).cast("tinyint"))
    )
    return _publish(
        Warehouse(spark, target), COMMENT_VISIBILITY, predictions_df, "p_hidden"
    )


def _hash_terms(comments: DataFrame) -> DataFrame:
    # The lookahead matches at every position, so a single pass extracts all overlapping bigrams.
    bigrams = F.regexp_extract_all("text", F.lit("(?s)(?=(..?))."))
    like_term = F.concat_ws("=", F.lit("is_like"), F.col("is_like").cast("string"))
    terms_df = comments.withColumn("terms", F.array_append(bigrams, like_term))
    return HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    ).transform(terms_df)
