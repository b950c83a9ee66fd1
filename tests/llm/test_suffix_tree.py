"""Tests comparing the distributed suffix tree with an in-memory reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tallymill.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.compare import assert_same_rows, collect_rows
from tests.fixtures import settings
from tests.llm.corpus import documents, edge_case_documents, spaced_words

END_TOKEN = " "


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_count, min_gain, discount=0.75):
        self.max_depth = max_depth
        self.states = {}
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.root_total = self.after[()].total() + 0.5 * (len(self.after[()]) + 1)
        for context in sorted(self.after.keys() - {()}, key=len):
            total = self.after[context].total()
            frequent = {
                token: n for token, n in self.after[context].items() if n >= min_count
            }
            bins = [
                (n, self.chance(context[1:], token)) for token, n in frequent.items()
            ]
            tail_count, tail_prob = total - sum(frequent.values()), 1 - sum(
                prob for _, prob in bins
            )
            gain = sum(
                n * math.log(n / total / prob)
                for n, prob in [*bins, (tail_count, tail_prob)]
                if n
            )
            if frequent and gain >= min_gain * len(frequent):
                token_probs = {
                    token: (n - discount) / total for token, n in frequent.items()
                }
                self.states[context] = (
                    token_probs,
                    (1 - sum(token_probs.values())) / tail_prob,
                )

    def steps(self, text):
        tokens = [END_TOKEN, *spaced_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(0, n - self.max_depth) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def chance(self, history, token):
        if not history:
            return (self.after[()][token] + 0.5) / self.root_total
        token_probs, backoff = self.states.get(history, ({}, 1))
        return token_probs.get(token) or backoff * self.chance(history[1:], token)

    def longest_state(self, history):
        return (
            len(history)
            if not history or history in self.states
            else self.longest_state(history[1:])
        )

    def scores(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            sum(math.log10(self.chance((), token)) for _, token in steps),
            sum(math.log10(self.chance(*step)) for step in steps),
            sum(self.longest_state(history) for history, _ in steps) / len(steps),
        )


def generate_patterned_text(seed: int) -> str:
    """Generate a random sequence of phrases, some with endings predictable only from their first word."""
    rng = random.Random(seed)
    phrases = [
        "red fox runs far",
        "old fox runs off",
        "The owl",
        "the fox",
        "hm",
        "far",
        f"rare{seed % 50}",
    ]
    return " ".join(rng.choices(phrases, k=rng.randint(0, 9)))


@pytest.fixture(scope="module")
def trees(spark):
    training_rows = [
        *edge_case_documents(),
        *((100 + n, generate_patterned_text(n)) for n in range(300)),
    ]
    tree = fit_suffix_tree(
        documents(spark, training_rows, clashing=True),
        max_depth=3,
        min_count=4,
        min_gain=3.0,
    )
    return tree, ReferenceSuffixTree(
        [text for _, text in training_rows], max_depth=3, min_count=4, min_gain=3.0
    )


@pytest.mark.parametrize("cached_nodes", [1, 1 << 20])
def test_scores_match_reference_for_seen_unseen_and_edge_case_texts(
    spark, trees, cached_nodes
):
    tree, reference = trees
    rows = [
        *edge_case_documents(),
        *((n, generate_patterned_text(n)) for n in range(280, 340)),
        (11, "red fox flies far"),
    ]
    rows += [(None, "old fox runs far")] * 40
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        scored = score_texts(
            documents(spark, rows, clashing=True), tree, cached_nodes=cached_nodes
        )
    assert_same_rows(
        scored,
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
        tolerance=1e-6,
    )


def test_only_divergent_contexts_become_states_and_probabilities_sum_to_one(trees):
    tree, reference = trees
    state_counts = (
        tree.nodes.filter("log_backoff IS NOT NULL").groupBy("length").count()
    )
    assert dict(collect_rows(state_counts)) == Counter(map(len, reference.states))
    assert ("red", "fox", "runs") in reference.states and (
        "hm",
        "red",
    ) not in reference.states
    for context in [("red", "fox", "runs"), (END_TOKEN,), ("the",), ("hm", "red")]:
        assert sum(
            reference.chance(context, token)
            for token in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)


def test_word_order_affects_score_but_not_unigram_base_score(spark, trees):
    texts = [
        (1, "red fox runs far old fox runs off"),
        (2, "red fox runs off old fox runs far"),
    ]
    original, swapped = (
        score_texts(documents(spark, texts), trees[0]).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > max(swapped.score, original.base_score) + 3
    assert original.mean_context > 1


def test_tree_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    scored = score_texts(
        documents(spark, [(1, "a b")]),
        fit_suffix_tree(documents(spark, []), max_depth=1),
    )
    assert collect_rows(scored) == [(1, 3, 0, 0.0, 0.0, 0.0)]
