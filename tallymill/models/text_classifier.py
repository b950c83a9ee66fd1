"""Multinomial naive Bayes with the model stored in DataFrames, so vocabulary size is unbounded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, log, log1p, struct

from tallymill.functions.numbers import or_zero, safe_divide
from tallymill.operators.aggregates import count_by_key
from tallymill.operators.joins import join_dimension
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class WordClassifier:
    """Naive Bayes text classifier. Both methods take word counts as (``key``, ``word``, ``cnt``).

    ``evidence`` holds the log-likelihood gain of each observed (word, label) pair over an unseen word.
    ``labels`` holds each label's log prior and unseen-word log-likelihood.
    """

    evidence: DataFrame
    labels: DataFrame

    @classmethod
    def fit(
        cls, counts: DataFrame, train_labels: DataFrame, smoothing: float = 0.1
    ) -> WordClassifier:
        """Train on the examples in ``train_labels`` (``key``, ``label``). An example may have multiple labels."""
        examples = join_dimension(counts, train_labels, "key")
        term_freqs = materialize(
            examples.groupBy("word", "label").agg(F.sum("cnt").alias("cnt"))
        )
        vocabulary_size = term_freqs.agg(count_distinct("word")).scalar()
        unseen_prob = safe_divide(
            lit(smoothing),
            or_zero("n_words") + smoothing * vocabulary_size,
            default=1.0,
        )
        labels = (
            count_by_key(train_labels, "label", "n_examples")
            .join(
                term_freqs.groupBy("label").agg(F.sum("cnt").alias("n_words")),
                "label",
                "left",
            )
            .select(
                "label",
                log("n_examples").alias("prior"),
                log(unseen_prob).alias("per_word"),
            )
        )
        return cls(
            term_freqs.select(
                "word", "label", log1p(col("cnt") / smoothing).alias("gain")
            ),
            materialize(labels),
        )

    def predict(self, counts: DataFrame, examples: DataFrame) -> DataFrame:
        """Add each example's most likely ``label``, among the labels seen with any of its words in training.

        Examples with no in-vocabulary words get the most frequent label, which is null only if the model is empty.
        """
        counts = join_dimension(counts, examples.select("key"), "key", "left_semi")
        matched = materialize(join_dimension(counts, self.evidence, "word"))
        lengths = (
            matched.select("key", "word", "cnt")
            .distinct()
            .groupBy("key")
            .agg(F.sum("cnt").alias("n_known"))
        )
        gains = matched.groupBy("key", "label").agg(
            F.sum(col("cnt") * col("gain")).alias("gain")
        )
        score = F.round(
            col("prior") + col("n_known") * col("per_word") + col("gain"), 9
        )
        predictions = (
            join_dimension(gains.join(lengths, "key"), self.labels, "label")
            .groupBy("key")
            .agg(F.min(struct(-score, "label"))["label"].alias("label"))
        )
        majority_label = self.labels.agg(
            F.min(struct(-col("prior"), "label"))["label"]
        ).scalar()
        return examples.join(predictions, "key", "left").withColumn(
            "label", coalesce("label", majority_label)
        )
