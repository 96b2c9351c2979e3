"""Supervised text classification from hand-labelled examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    upper,
    when,
)

from lakeloom.functions.words import has_words, terms
from lakeloom.plans.sizing import spread
from lakeloom.plans.staging import cached


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on unigram and bigram features; the bigrams capture negation.

    Features are hashed, so there is no vocabulary to fit and the model's size does not depend on the data.
    """

    labels: Sequence[str | bool]
    model: LogisticRegressionModel | None

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        text_col: str,
        label_col: Column,
        labels: Sequence[str | bool],
        *,
        num_features: int = 2**15,
        regularization: float = 0.3,
        max_iterations: int = 15,
    ) -> TextClassifier:
        """Fit a classifier on ``train_df``, whose ``label_col`` values must be in ``labels``.

        With no training rows, the classifier always predicts the first label.
        """
        label_index = (array_position(lit(list(labels)), label_col) - 1).alias("label")
        with cached(
            _with_features(train_df, text_col, num_features).select(
                "__features", label_index
            )
        ) as features_df:
            estimator = LogisticRegression(
                featuresCol="__features",
                regParam=regularization,
                maxIter=max_iterations,
            )
            return cls(
                labels,
                (
                    None
                    if features_df.isEmpty()
                    else _without_summary(estimator.fit(features_df))
                ),
            )

    def classify(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``; it is null where the text has no words."""
        if self.model is None:
            scored_df = df.withColumn("prediction", lit(0))
        else:
            scored_df = self.model.transform(
                _with_features(df, text_col, self.model.numFeatures)
            )
        predicted_label = lit(list(self.labels))[col("prediction").cast("int")]
        return scored_df.select(
            *df.columns,
            when(has_words(col(text_col)), predicted_label).alias(output_col),
        )


def _without_summary(model: LogisticRegressionModel) -> LogisticRegressionModel:
    """Remove the model's training summary.

    The summary would serialize the SparkSession into tasks, which fails once the session has used an Observation.
    """
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def _with_features(df: DataFrame, text_col: str, num_features: int) -> DataFrame:
    # Uppercase first to case-fold letters like the German sharp s, which uppercases to multiple characters.
    normalized_terms = terms(upper(coalesce(text_col, lit(""))))
    tokens_df = NGram(n=2, inputCol="__words", outputCol="__pairs").transform(
        df.withColumn("__words", normalized_terms)
    )
    tokens_df = tokens_df.withColumn("__terms", concat("__words", "__pairs"))
    return HashingTF(
        numFeatures=num_features,
        binary=True,
        inputCol="__terms",
        outputCol="__features",
    ).transform(tokens_df)


def train_and_predict(
    df: DataFrame,
    text_col: str,
    label_col: Column,
    labels: Sequence[str | bool],
    train_filter: Column,
    output_col: str,
) -> DataFrame:
    """Train on the labelled texts that match ``train_filter``, then classify every row from its text alone.

    ``in_training`` flags the training rows, so accuracy can be measured on the held-out rows.
    """
    in_training = (
        train_filter & label_col.isin(*labels) & has_words(col(text_col))
    ).eqNullSafe(True)
    df = spread(df.withColumn("in_training", in_training))
    return TextClassifier.train(
        df.filter("in_training"), text_col, label_col, labels
    ).classify(df, text_col, output_col)
