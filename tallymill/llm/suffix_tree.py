"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The root is a unigram model. The tree is built one level at a time: a frequent context becomes a state if its
next-token distribution diverges enough from that of its suffix. A state stores discounted probabilities for its
frequent next tokens and backs off to its suffix for the remaining probability mass, normalized so that the
distribution sums to one. Each token is scored by the longest state that is a suffix of its history.

Each node stores a delta relative to its suffix, so the deltas along the path from the root sum to the prediction
of the longest state and can be looked up in any order. The tree is a DataFrame that grows with the corpus. Tasks
keep the most frequent nodes in a bounded cache and look up the rest in the tree's shards. Texts are never
shuffled, so duplicate texts do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log10,
    max_by,
    octet_length,
    shiftright,
    shiftrightunsigned,
    when,
)

from tallymill.functions.numbers import or_zero
from tallymill.llm import ngrams
from tallymill.llm.bloom import build_bloom_filter
from tallymill.llm.frames import (
    BATCH_BYTES,
    Workspace,
    limit_arrow_batch_size,
    materialize,
    sanitize_text,
)
from tallymill.session import get_shuffle_partitions

_TEXT_BYTES_PER_SHARD = 2 * BATCH_BYTES
_NODES_PER_SHARD = 1 << 19
_BYTES_PER_ROW = 8
_STEP_TYPES = {"log_lift": "double", "log_backoff": "double", "depth_step": "int"}


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree. ``n_tokens`` is the training token count and ``n_symbols`` is the vocabulary size.

    ``nodes`` has one row per n-gram, with its ``key``, ``length`` and ``count``. If a state stores the n-gram's last
    token, ``log_lift`` is the log ratio of that token's probability to its backoff probability. If the n-gram is
    itself a state, it has a ``log_backoff`` and a ``depth_step``, its depth minus that of its longest suffix state.
    Logarithms are base 10.
    """

    nodes: DataFrame
    max_depth: int
    n_tokens: int
    n_symbols: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 8,
    min_gain: float = 8.0,
    discount: float = 0.75,
    text_col: str = "text",
) -> SuffixTree:
    """Fit a suffix tree on all rows of ``docs``.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.

    The root uses additive smoothing of 0.5, with one extra entry for out-of-vocabulary words. A context of up to
    ``max_depth`` tokens stores the tokens that follow it at least ``min_count`` times, subtracting ``discount`` from
    each count. It is kept if its count times its Kullback-Leibler divergence from its suffix is at least
    ``min_gain`` nats per stored token.

    A null or empty text is a single end token, and duplicate rows are all counted. Empty input gives a root-only tree.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    n_shards = _num_partitions(texts, _text_bytes(texts), _TEXT_BYTES_PER_SHARD)
    with Workspace(docs.sparkSession, "suffix-tree") as workspace:
        unigrams = workspace.save(
            _count_ngrams(texts, ngrams.NgramCounter(0, 1, n_shards)).select(
                "key", "count"
            )
        )
        n_tokens, n_symbols = unigrams.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        null_cols = {name: lit(None).cast(dtype) for name, dtype in _STEP_TYPES.items()}
        node_dfs = [unigrams.withColumns({"length": lit(1), **null_cols})]

        root_prob = (col("count") + 0.5) / _root_total(n_tokens, n_symbols)
        lower_order = unigrams.filter(col("count") >= min_count).withColumns(
            {"prob": root_prob, "suffix_depth": lit(0)}
        )
        for depth in range(1, max_depth + 1):
            counter = ngrams.NgramCounter(
                depth, min_count, n_shards, build_bloom_filter(lower_order, "key")
            )
            suffixes = lower_order.select(
                col("key").alias("suffix"),
                col("prob").alias("predicted"),
                "suffix_depth",
            )
            ngram_counts = workspace.save(
                _count_ngrams(texts, counter).join(suffixes, "suffix")
            )
            states = workspace.save(
                _diverging_contexts(ngram_counts, lower_order, min_gain, discount)
            )
            lower_order = workspace.save(
                _estimate_probabilities(ngram_counts, states, depth, discount)
            )

            depth_step = (depth - col("suffix_depth")).alias("depth_step")
            node_dfs += [
                lower_order.select("key", "count", "log_lift").withColumn(
                    "length", lit(depth + 1)
                ),
                states.select(col("context").alias("key"), "log_backoff", depth_step),
            ]

        unioned = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), node_dfs
        )
        merged = unioned.groupBy("key").agg(
            *[F.max(name).alias(name) for name in unioned.drop("key").columns]
        )
        return SuffixTree(
            materialize(merged, "suffix-tree"), max_depth, n_tokens, n_symbols
        )


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    id_col: str = "doc_id",
    text_col: str = "text",
    cached_nodes: int = 1 << 20,
) -> DataFrame:
    """Score each row of ``docs``, which must have integer IDs. The output columns are:

    - ``doc_id``, ``n_tokens`` and ``n_known``, the number of in-vocabulary tokens;
    - ``base_score`` and ``score``, the text's log10 probability under the unigram model and under the full tree;
    - ``mean_context``, the mean length of the states used to predict its tokens.

    At most ``cached_nodes`` nodes (22 bytes each) are sent to every task. The cache size does not affect the scores.

    A null or empty text is a single end token, and there is no limit on text length. Duplicate rows and null IDs
    are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    nodes = tree.nodes.select(
        "key",
        "count",
        when(col("length") == 1, col("count")).otherwise(0).alias("token_count"),
        (or_zero(col("log_lift")) + or_zero(col("log_backoff")))
        .cast("float")
        .alias("log_step"),
        or_zero(col("depth_step")).cast("short").alias("depth_step"),
    )
    n_nodes = nodes.count()
    n_shards = _num_partitions(nodes, n_nodes, _NODES_PER_SHARD)
    bloom_filter = build_bloom_filter(tree.nodes.filter(col("length") > 1), "key")
    scorer = ngrams.BlockScorer(
        tree.max_depth,
        n_shards,
        bloom_filter,
        _build_node_cache(nodes, min(cached_nodes, n_nodes)),
    )

    limit_arrow_batch_size(docs.sparkSession)
    with Workspace(docs.sparkSession, "text-scores") as workspace:
        # Block assignment depends on row order, so materialize the blocks before anything references them.
        blocks = workspace.save(
            texts.mapInArrow(
                scorer.begin,
                f"block long, {ngrams.TEXTS_SCHEMA}, {ngrams.LOOKUP_REQUEST_SCHEMA}",
            )
        )
        requests = blocks.filter(col("shard").isNotNull()).select(
            "block", "shard", "n_keys", "gaps"
        )
        pending = blocks.filter(col("shard").isNull()).drop("shard", "n_keys", "gaps")
        cogrouped = pending.groupBy("block").cogroup(
            _lookup_nodes(requests, nodes, n_shards).groupBy("block")
        )
        finalize_scores = partial(
            ngrams.finish, _root_total(tree.n_tokens, tree.n_symbols)
        )
        return materialize(
            cogrouped.applyInArrow(finalize_scores, ngrams.SCORES_SCHEMA), "text-scores"
        )


def _build_node_cache(nodes: DataFrame, max_nodes: int) -> ngrams.NodeCache:
    """Build a direct-mapped cache that keeps the most frequent node for each slot."""
    n_slots = 1 << (max_nodes // 2).bit_length()
    most_frequent_key = max_by("key", "count").alias("key")
    cached_keys = (
        nodes.groupBy(col("key").bitwiseAND(n_slots - 1))
        .agg(most_frequent_key)
        .select("key")
    )
    return ngrams.NodeCache.of(
        nodes.drop("count").join(cached_keys, "key", "left_semi").toArrow(), n_slots
    )


def _lookup_nodes(requests: DataFrame, nodes: DataFrame, n_shards: int) -> DataFrame:
    sharded_nodes = nodes.drop("count").withColumn(
        "shard", shiftright(shiftrightunsigned("key", 32) * n_shards, 32)
    )
    unioned = sharded_nodes.unionByName(requests, allowMissingColumns=True)
    unioned = unioned.repartitionById(n_shards, col("shard").cast("int"))
    return unioned.sortWithinPartitions("shard", asc_nulls_first("block")).mapInArrow(
        ngrams.answer, ngrams.LOOKUP_RESPONSE_SCHEMA
    )


def _count_ngrams(texts: DataFrame, counter: ngrams.NgramCounter) -> DataFrame:
    limit_arrow_batch_size(texts.sparkSession)
    packed = texts.mapInArrow(counter.pack, ngrams.PACKED_COUNTS_SCHEMA)
    return packed.groupBy("shard").applyInArrow(
        lambda shard: counter.add_up(shard), ngrams.COUNTS_SCHEMA
    )


def _diverging_contexts(
    ngram_counts: DataFrame, lower_order: DataFrame, min_gain: float, discount: float
) -> DataFrame:
    """Return the contexts that become states, as (``context``, ``total``, ``suffix_depth``, ``log_backoff``).

    Tokens that a context does not store are pooled into one bucket when computing the divergence.
    """
    contexts = ngram_counts.groupBy("context").agg(
        count("*").alias("n_listed"),
        F.sum("count").alias("listed"),
        greatest(1 - F.sum("predicted"), lit(1e-15)).alias("rest_predicted"),
        F.sum(col("count") * log(col("count") / col("predicted"))).alias("surprise"),
    )
    total = col("total")
    tail_count = col("total") - col("listed")
    tail_term = when(
        tail_count > 0, tail_count * log(tail_count / col("rest_predicted"))
    ).otherwise(0)
    gain = col("surprise") + tail_term - total * log(total)
    backoff = (tail_count + discount * col("n_listed")) / total / col("rest_predicted")
    return (
        contexts.join(
            lower_order.withColumnsRenamed({"key": "context", "count": "total"}),
            "context",
        )
        .filter(gain >= min_gain * col("n_listed"))
        .select("context", "total", "suffix_depth", log10(backoff).alias("log_backoff"))
    )


def _estimate_probabilities(
    ngram_counts: DataFrame, states: DataFrame, depth: int, discount: float
) -> DataFrame:
    """Compute each n-gram's ``prob``, ``log_lift`` and ``suffix_depth`` (the length of its longest suffix state)."""
    discounted_prob = (col("count") - discount) / col("total")
    suffix_states = states.select(
        col("context").alias("suffix"), lit(depth).alias("depth")
    )
    joined = ngram_counts.join(states.drop("suffix_depth"), "context", "left").join(
        suffix_states, "suffix", "left"
    )
    return joined.select(
        "key",
        "count",
        coalesce(discounted_prob, "predicted").alias("prob"),
        (log10(discounted_prob / col("predicted")) - col("log_backoff")).alias(
            "log_lift"
        ),
        coalesce("depth", "suffix_depth").alias("suffix_depth"),
    )


def _root_total(n_tokens: int, n_symbols: int) -> float:
    return n_tokens + 0.5 * (n_symbols + 1)


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0


def _num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_size / partition_size)
    )
