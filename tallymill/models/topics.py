"""Topic modelling using non-negative matrix factorization (NMF) with alternating least squares.

The document-topic and word-topic factors are both DataFrames. Each is solved in turn, row by row, with the
other held fixed, so there is no limit on vocabulary size or document count.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    sqrt,
    transform,
    try_add,
    when,
    zip_with,
)

from tallymill.models.matrices import (
    gram_matrix,
    map_rows,
    random_vector,
    weighted_sums,
)
from tallymill.operators.bipartite import BipartiteGraph
from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import top_k_per_group
from tallymill.sources.scratch import IterationState, materialize

logger = logging.getLogger(__name__)

_NUM_SWEEPS = 30
# A small L2 penalty lets two topics share a theme; without it, one of them would collapse to zero.
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Topics:
    """Fitted topics: ``words`` holds each topic's top words, and ``mixes`` each document's ``weight`` per topic."""

    words: DataFrame
    mixes: DataFrame


def learn_topics(
    counts: DataFrame,
    docs: DataFrame,
    n_topics: int = 12,
    n_top_words: int = 10,
    max_doc_fraction: float = 0.5,
    min_count: int = 5,
    tolerance: float = 0.01,
    max_iter: int = 30,
    seed: int = 0,
) -> Topics:
    """Fit a topic model on ``counts`` (``key``, ``word``, ``cnt``) for the keys in ``docs``.

    The vocabulary consists of words with at least ``min_count`` occurrences, excluding uninformative ones found in
    more than ``max_doc_fraction`` of the documents. Documents with no vocabulary words get a uniform topic
    distribution. Training stops when the relative gain in the explained sum of squares is at most ``tolerance``,
    and logs a warning if ``max_iter`` is reached first.
    """
    spark = counts.sparkSession
    term_weights = _weighted_words(
        materialize(counts), max(1.0, max_doc_fraction * docs.count()), min_count
    )
    checkpoints = {
        "word": IterationState(spark, "topic-words"),
        "key": IterationState(spark, "topic-mixes"),
    }
    with BipartiteGraph(term_weights, "word", "key", n_values=n_topics + 2) as graph:

        def solve_factors(
            node_col: str, fixed_factors: DataFrame, gram: np.ndarray
        ) -> tuple[DataFrame, np.ndarray]:
            targets = weighted_sums(
                graph.along_edges(fixed_factors), node_col, n_topics
            )
            factors = checkpoints[node_col].save(
                map_rows(targets, partial(_nonnegative_least_squares, gram))
            )
            return factors, gram_matrix(factors, n_topics)

        initial_vector = transform(
            random_vector("key", n_topics, seed), lambda x: F.pow(x, 8)
        )
        doc_factors = graph.items.select("key", initial_vector.alias("vector"))
        doc_gram, explained = gram_matrix(doc_factors, n_topics), 0.0
        for _ in range(max_iter):
            word_factors, word_gram = solve_factors("word", doc_factors, doc_gram)
            doc_factors, doc_gram = solve_factors("key", word_factors, word_gram)
            prev_explained, explained = explained, float((word_gram * doc_gram).sum())
            if explained - prev_explained <= tolerance * explained:
                break
        else:
            logger.warning("The topics were still changing after %d steps", max_iter)
    return _normalize_topics(
        word_factors, docs.join(doc_factors, "key", "left"), n_topics, n_top_words
    )


def _weighted_words(
    counts: DataFrame, max_doc_freq: float, min_count: int
) -> DataFrame:
    """Weight words by sqrt(relative term frequency), so documents have unit L2 norm and no word dominates."""
    word_stats = counts.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("n_texts")
    )
    vocabulary = word_stats.filter(
        (col("cnt") >= min_count) & (col("n_texts") <= max_doc_freq)
    )
    counts = materialize(
        join_dimension(counts, vocabulary.select("word"), "word", "left_semi")
    )
    with_doc_length = join_dimension(
        counts, counts.groupBy("key").agg(F.sum("cnt").alias("size")), "key"
    )
    return materialize(
        with_doc_length.select(
            "word", "key", sqrt(col("cnt") / col("size")).alias("weight")
        )
    )


def _nonnegative_least_squares(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for each row of ``targets`` using coordinate descent."""
    gram = gram + np.diag(_RIDGE_PENALTY * gram.diagonal())
    weights = np.zeros_like(targets)
    for _ in range(_NUM_SWEEPS):
        for topic in np.flatnonzero(gram.diagonal()):
            step = (targets[:, topic] - weights @ gram[topic]) / gram[topic, topic]
            weights[:, topic] = np.maximum(weights[:, topic] + step, 0)
    return weights


def _normalize_topics(
    word_factors: DataFrame, doc_factors: DataFrame, n_topics: int, n_top_words: int
) -> Topics:
    """Normalize each topic's word weights, then each document's topic weights, to sum to one."""
    entries = word_factors.select(
        "word", posexplode("vector").alias("topic", "weight")
    ).filter(col("weight") > 0)
    totals_by_topic = dict(entries.groupBy("topic").sum("weight").collect())
    totals = lit([totals_by_topic.get(topic, 0.0) for topic in range(n_topics)])
    word_probs = entries.withColumn("weight", col("weight") / get(totals, "topic"))

    scaled = zip_with("vector", totals, lambda weight, total: weight * total)
    doc_factors = doc_factors.select(
        "key",
        scaled.alias("amounts"),
        aggregate(scaled, lit(0.0), try_add).alias("sum"),
    )
    topic_probs = when(
        col("sum") > 0, transform("amounts", lambda weight: weight / col("sum"))
    )
    topic_probs = topic_probs.otherwise(lit([1 / n_topics] * n_topics))
    return Topics(
        top_k_per_group(word_probs, "topic", [desc("weight"), "word"], n_top_words),
        doc_factors.select("key", posexplode(topic_probs).alias("topic", "weight")),
    )
