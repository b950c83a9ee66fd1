"""Toxicity scoring based on fuzzy matching of abusive terms and their surrounding context.

Every word is matched against a lexicon. Each hit has a confidence (the probability that it is a true positive)
and a context score from the surrounding window (the probability that the term is used abusively rather than
quoted or reported). A text's score is the expected maximum context score over its true hits, scaled down when
its hit count or density is lower than that of toxic texts. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.frames import with_arrow_columns, sanitize_text
from tallymill.llm.levenshtein import TermMatcher
from tallymill.llm.words import ALPHANUMERIC, Words

TOXICITY_THRESHOLD = 0.7
CONTEXT_WINDOW = 8

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dein deine toi vous votre tú eres usted".split()
)
REPORTED_SPEECH_WORDS = (
    "said says wrote called calls calling quote quoted word term insult slur "
    "sagte schrieb nannte wort dit écrit mot insulte dijo escribió llamó palabra"
).split()

# Intercept and context feature weights for the log-odds that a term is used abusively.
_PLAIN = 4.0
_ADDRESSED = 1.0
_REPORTED = -3.5
_QUOTED = -5.0
_STRENGTH_PER_EDIT = 0.9


@dataclass(frozen=True)
class Lexicon:
    """Lowercase ``terms`` mapped to the probability that a text using them is toxic. ``idiot*`` denotes a stem.

    ``harmless`` is an allowlist of words that resemble misspelled terms; the more of them match a term, the lower the
    weight of its other fuzzy matches. ``base_rate`` is the probability that a text with no hits is toxic.
    ``calibration`` holds the weights that turn the features from ``ToxicityScorer.measure`` into the log-odds that
    a text has enough hits; by default, one hit is enough.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    base_rate: float = 0.01
    calibration: tuple[float, float, float] = (5.0, 0.0, 0.0)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    window: int = CONTEXT_WINDOW,
    text_col: str = "text",
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``n_hits`` to ``docs``, using ``window`` words of context on each side of a hit.

    The score depends only on the text. A null or empty text gets the lexicon's base rate, and there is no limit on
    text length. Duplicate rows are preserved, existing output columns are overwritten, and empty input gives
    empty output.
    """
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        "toxicity double, n_hits long",
        ToxicityScorer(lexicon, window).score,
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, leaving all columns unchanged."""
    scored = score_toxicity(
        docs.selectExpr("struct(*) AS row"), lexicon, text_col=f"row.{text_col}"
    )
    return scored.filter(scored["toxicity"] < threshold).select("row.*")


def split_words(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Tokenize into alphanumeric runs. Return the words, their vocabulary indices and the lowercased vocabulary."""
    normalized = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    words = Words(
        pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pN\pM]", " "),
        ALPHANUMERIC,
    )
    encoded = words.strings().dictionary_encode()
    return words, encoded.indices.to_numpy(), pc.utf8_lower(encoded.dictionary)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


class ToxicityScorer:
    """Scores batches of texts against a lexicon."""

    def __init__(self, lexicon: Lexicon, window: int = CONTEXT_WINDOW):
        terms = sorted(lexicon.terms, key=lambda term: (-lexicon.terms[term], term))
        self._matcher = TermMatcher(terms)
        self._chances = np.array([lexicon.terms[term] for term in terms], float).clip(
            0, 1 - 1e-6
        )
        self._harmless = pa.array(sorted(lexicon.harmless), pa.string())
        matched_ids, _ = self._matcher.match(self._harmless)
        self._trust = 1 / (
            1 + np.bincount(matched_ids[matched_ids >= 0], minlength=len(terms))
        )
        self._base_rate = lexicon.base_rate
        self._calibration = lexicon.calibration
        self._window = window

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the toxicity score and hit count for each text."""
        abuse_scores, features, n_hits = self.measure(texts)
        return [
            self._base_rate
            + (1 - self._base_rate)
            * abuse_scores
            * logistic(features @ self._calibration),
            n_hits,
        ]

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's expected maximum context score over true hits, calibration features and hit count.

        The features are a constant 1, ``log1p`` of the total hit evidence and ``log1p`` of the evidence per 100 words.
        """
        words, word_ids, vocabulary = split_words(texts)
        vocab_confidences = self._strengths(vocabulary)
        hits = np.flatnonzero((vocab_confidences > 0)[word_ids])
        text_ids = np.searchsorted(words.bounds, hits, "right") - 1
        context_scores = self._context_scores(
            words, word_ids, vocabulary, hits, text_ids
        )

        expected_scores = [0.0] * len(texts)
        no_hit_probs = [1.0] * len(texts)
        order = np.argsort(-context_scores, kind="stable")
        confidences = vocab_confidences[word_ids[hits]]
        for text_id, context_score, confidence in zip(
            *(arr[order].tolist() for arr in (text_ids, context_scores, confidences))
        ):
            expected_scores[text_id] += (
                no_hit_probs[text_id] * confidence * context_score
            )
            no_hit_probs[text_id] *= 1 - confidence

        evidence = np.bincount(text_ids, -np.log1p(-confidences), len(texts))
        density = 100 * evidence / np.maximum(np.diff(words.bounds), 1)
        features = np.column_stack(
            [np.ones(len(texts)), np.log1p(evidence), np.log1p(density)]
        )
        return (
            np.array(expected_scores),
            features,
            np.bincount(text_ids, minlength=len(texts)),
        )

    def _strengths(self, vocabulary: pa.Array) -> np.ndarray:
        term_ids, edit_distances = self._matcher.match(vocabulary)
        matched = np.flatnonzero(term_ids >= 0)
        matched_ids = term_ids[matched]
        n_edits = edit_distances[matched]
        is_harmless = pc.is_in(vocabulary.take(matched), self._harmless).to_numpy(
            zero_copy_only=False
        )
        match_weights = np.where(
            n_edits == 0,
            1,
            ~is_harmless * self._trust[matched_ids] * _STRENGTH_PER_EDIT**n_edits,
        )
        confidences = np.zeros(len(vocabulary))
        confidences[matched] = self._chances[matched_ids] * match_weights
        return confidences

    def _context_scores(
        self,
        words: Words,
        word_ids: np.ndarray,
        vocabulary: pa.Array,
        hits: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        window_starts = np.maximum(hits - self._window, words.bounds[text_ids])
        window_ends = np.minimum(hits + self._window + 1, words.bounds[text_ids + 1])

        def has_cue(cues: list[str]) -> np.ndarray:
            positions = np.flatnonzero(
                pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)[
                    word_ids
                ]
            )
            return np.searchsorted(positions, window_ends) > np.searchsorted(
                positions, window_starts
            )

        # Extend each window's byte range up to the adjacent words so it includes the surrounding punctuation.
        byte_starts = np.maximum(
            np.append(0, words.ends)[window_starts], words.text_starts[text_ids]
        )
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[window_ends],
            words.text_starts[text_ids + 1],
        )
        quotes = np.flatnonzero(words.data == ord('"'))
        next_quote = np.searchsorted(quotes, words.starts[hits])
        is_open = (
            next_quote - np.searchsorted(quotes, words.text_starts[text_ids])
        ) % 2 == 1
        is_quoted = (
            is_open
            & (np.searchsorted(quotes, byte_starts) < next_quote)
            & (next_quote < np.searchsorted(quotes, byte_ends))
        )

        return logistic(
            _PLAIN
            + _ADDRESSED * has_cue(SECOND_PERSON_WORDS)
            + _REPORTED * has_cue(REPORTED_SPEECH_WORDS)
            + _QUOTED * is_quoted
        )
