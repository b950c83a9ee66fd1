"""Language-agnostic training of a toxicity lexicon from labelled documents."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from tallymill.functions.arrays import find_run_offsets, parent_indices, to_lists
from tallymill.llm.frames import Workspace, with_arrow_columns, sanitize_text
from tallymill.llm.levenshtein import WILDCARD, TermMatcher
from tallymill.llm.toxicity import Lexicon, ToxicityScorer, logistic, split_words
from tallymill.llm.words import ALPHANUMERIC, Words, shingles

_STEM_LENGTHS = (4, 5, 6)
_WORDS_PER_STEM = 3
_MIN_PROBABILITY = 0.6
_MIN_SUPPORT = 2
_FAMILY_SHINGLE_WORDS = 5
_RIDGE, _NEWTON_STEPS = 0.3, 25


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Learn the words and stems that predict label 1, and an allowlist of similarly spelled words from label 0.

    Trains on at most ``max_examples`` labelled documents, sampled by ID hash, and evaluates at most ``max_terms``
    candidates; these limits bound the data that is broadcast and collected. Near-duplicates count as one example,
    because otherwise every rare word in a heavily duplicated toxic text would be selected as a term.

    Null IDs and labels are ignored, and an ID with both labels is toxic. Without toxic examples there are no terms.
    """
    labelled = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") == 1).alias("toxic")
    ).dropna()
    sample = (
        labelled.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sample), "id"
    )
    texts = with_arrow_columns(
        texts.withColumn("text", sanitize_text("text")),
        col("text"),
        "family long",
        _min_shingle_hashes,
    )
    with Workspace(docs.sparkSession, "lexicon") as workspace:
        examples = workspace.save(
            texts.groupBy("family", "toxic").agg(F.min("text").alias("text"))
        )
        n_toxic, n_examples = examples.agg(count_if("toxic"), count("*")).first()
        count_exprs = [
            count_if("toxic").alias("n_toxic"),
            count_if(~col("toxic")).alias("n_clean"),
        ]
        word_counts = workspace.save(
            _explode_words(examples).groupBy("word").agg(*count_exprs)
        )

        candidates = _find_candidate_terms(
            word_counts, prior=(n_toxic + 1) / (n_examples + 2)
        ).limit(max_terms)
        postings = _explode_words(examples.filter("toxic")).select(
            "family", explode(_word_and_stems("word")).alias("term")
        )
        postings = postings.join(broadcast(candidates), "term")
        term_stats = (
            postings.groupBy(*candidates.columns)
            .agg(collect_set("family").alias("examples"))
            .collect()
        )
        terms, n_covered = _choose_terms(
            term_stats, beyond_chance=math.log(word_counts.count() + 1) + 2
        )

        matcher = TermMatcher(list(terms))
        clean_df = word_counts.filter(col("n_clean") >= greatest("n_toxic", lit(1)))
        clean_df = with_arrow_columns(
            clean_df,
            col("word"),
            "n_edits long",
            lambda batch: [matcher.match(batch)[1]],
        )
        allowlist = frozenset(
            row.word
            for row in clean_df.filter(col("n_edits") > 0).select("word").collect()
        )
        lexicon = Lexicon(
            terms,
            allowlist,
            base_rate=(n_toxic - n_covered + 0.1) / (n_examples - n_covered + 10),
        )

        scorer = ToxicityScorer(lexicon)
        schema = "abuse double, constant double, evidence double, density double"
        features = with_arrow_columns(
            examples,
            col("text"),
            schema,
            lambda batch: _as_columns(*scorer.measure(batch)[:2]),
        )
        train_rows = features.filter(col("abuse") > 0).drop("family", "text").collect()
    return (
        replace(
            lexicon, calibration=_fit_logistic_regression(np.array(train_rows, float))
        )
        if train_rows
        else lexicon
    )


def _min_shingle_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's minimum shingle hash (MinHash), which near-duplicates are likely to share."""
    words = Words(texts, ALPHANUMERIC)
    word_hashes = words.hashes()
    fingerprints = np.zeros(len(texts), np.uint64)
    np.add.at(fingerprints, parent_indices(words.bounds), word_hashes)
    shingle_hashes, offsets = shingles(word_hashes, words.bounds, _FAMILY_SHINGLE_WORDS)
    has_shingles = np.diff(offsets) > 0
    fingerprints[has_shingles] = np.minimum.reduceat(
        shingle_hashes, offsets[:-1][has_shingles]
    )
    return [fingerprints.view(np.int64)]


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    words, codes, vocabulary = split_words(texts)
    encoded = vocabulary.dictionary_encode()
    packed_pairs = np.sort(
        parent_indices(words.bounds) << 32 | encoded.indices.to_numpy()[codes]
    )
    text_indices, word_ids = np.divmod(
        packed_pairs[find_run_offsets(packed_pairs)[:-1]], 1 << 32
    )
    return [
        to_lists(
            encoded.dictionary.take(word_ids),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )
    ]


def _explode_words(examples: DataFrame) -> DataFrame:
    tokenized = with_arrow_columns(
        examples, col("text"), "words array<string>", _distinct_words
    )
    return tokenized.select("family", "toxic", explode("words").alias("word"))


def _word_and_stems(word_col: str) -> Column:
    """Return an array of the word and its wildcard stems."""
    stems = [
        when(length(word_col) > n, concat(substring(word_col, 1, n), lit(WILDCARD)))
        for n in _STEM_LENGTHS
    ]
    return array_compact(array(col(word_col), *stems))


def _find_candidate_terms(word_counts: DataFrame, prior: float) -> DataFrame:
    """Return terms found mostly in toxic examples, ranked by ``evidence`` (log-likelihood ratio against ``prior``)."""
    sums = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    terms = (
        word_counts.withColumn("term", explode(_word_and_stems("word")))
        .groupBy("term")
        .agg(*sums, count("*").alias("n"))
    )
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    probability = (n_toxic + prior) / (n_toxic + n_clean + 1)
    llr = n_toxic * log(probability / prior) + n_clean * log(
        (1 - probability) / (1 - prior)
    )
    return (
        terms.filter((n_toxic >= _MIN_SUPPORT) & (probability >= _MIN_PROBABILITY))
        .filter(~col("term").endswith(WILDCARD) | (col("n") >= _WORDS_PER_STEM))
        .select(
            "term",
            "n_toxic",
            "n_clean",
            probability.alias("chance"),
            llr.alias("evidence"),
        )
        .orderBy(desc("evidence"), "term")
    )


def _choose_terms(
    candidates: list[Row], beyond_chance: float
) -> tuple[dict[str, float], int]:
    """Return the selected terms with their probabilities, and the number of toxic examples they cover.

    Selection is greedy, in descending order of precision. A candidate qualifies if its log-likelihood ratio exceeds
    what any vocabulary word would reach by chance, or if it covers several examples that no earlier term does. A
    stem's probability is based on the words it adds, so a broad stem gets no credit for terms already selected.
    """
    terms, covered, selected = {}, set(), []
    for candidate in sorted(
        candidates, key=lambda row: (-row.chance, -len(row.term), row.term)
    ):
        is_significant = (
            candidate.evidence >= beyond_chance
            and len(candidate.examples) >= _MIN_SUPPORT
        )
        if (
            not is_significant
            and len(set(candidate.examples) - covered) <= _MIN_SUPPORT
        ):
            continue
        subsumed = [
            other for other in selected if _stem_matches(candidate.term, other.term)
        ]
        n_toxic = candidate.n_toxic - sum(other.n_toxic for other in subsumed)
        n_clean = candidate.n_clean - sum(other.n_clean for other in subsumed)
        if (
            probability := min(
                candidate.chance, (n_toxic + 1) / (n_toxic + n_clean + 1)
            )
        ) >= _MIN_PROBABILITY:
            terms[candidate.term] = probability
            covered.update(candidate.examples)
            if not any(_stem_matches(other.term, candidate.term) for other in selected):
                selected = [
                    other
                    for other in selected
                    if not _stem_matches(candidate.term, other.term)
                ] + [candidate]
    return terms, len(covered)


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(WILDCARD) and term.startswith(stem.removesuffix(WILDCARD))


def _as_columns(abuse_scores: np.ndarray, features: np.ndarray) -> list[np.ndarray]:
    return [abuse_scores, *features.T.copy()]


def _fit_logistic_regression(examples: np.ndarray) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression to rows of (label, sample weight, features) by Newton's method."""
    labels = examples[:, 0]
    weights = examples[:, 1]
    features = examples[:, 2:]
    coefs = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = logistic(features @ coefs)
        hessian = features.T * weights * probs * (
            1 - probs
        ) @ features + _RIDGE * np.eye(len(coefs))
        coefs += np.linalg.solve(
            hessian, weights * (labels - probs) @ features - _RIDGE * coefs
        )
    return tuple(coefs.tolist())
