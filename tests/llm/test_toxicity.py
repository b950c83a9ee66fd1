"""Tests for term matching, toxicity scoring and lexicon learning. All insults and quotations are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.levenshtein import TermMatcher, allowed_edits
from tallymill.llm.lexicon import learn_lexicon
from tallymill.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    drop_toxic,
    score_toxicity,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
)

LEXICON = Lexicon(
    dict.fromkeys(["idiot", "dolt", "nincompoop", "loser", "blöd*"], 0.99),
    frozenset({"closer"}),
)
TERMS = st.builds(
    str.__add__, st.text("abé", min_size=1, max_size=11), st.sampled_from(["", "", "*"])
)
LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_nearest_term(word: str, terms: list[str]) -> tuple[int, int]:
    def count_edits(term: str) -> int:
        return (
            int(not word.startswith(term[:-1]))
            if term.endswith("*")
            else edit_distance(word, term)
        )

    matches = [
        (count_edits(term), i)
        for i, term in enumerate(terms)
        if count_edits(term) <= allowed_edits(term)
    ]
    return min(matches, default=(0, -1))[::-1]


def score_texts(spark, texts: list[str], lexicon: Lexicon = LEXICON) -> list[float]:
    scored = score_toxicity(documents(spark, enumerate(texts)).coalesce(1), lexicon)
    return [
        score for _, score in sorted(collect_rows(scored.select("doc_id", "toxicity")))
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(TERMS, unique=True),
    st.lists(st.text("abéz", min_size=1, max_size=12), max_size=30),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    words += [term[1:].rstrip("*") + "z" for term in terms]
    term_indices, distances = TermMatcher(terms).match(pa.array(words, pa.string()))
    assert list(zip(term_indices.tolist(), distances.tolist())) == [
        find_nearest_term(word, terms) for word in words
    ]


def test_flags_misspelled_terms_but_not_similar_harmless_words(spark):
    abusive = [
        "What an IDIOT!",
        "such an id1ot",
        "idiiot…",
        "a ninconpop",
        "BLÖDMANN",
        "loser",
    ]
    harmless = ["come closer", "a colt and a doll", "idiomatic", "blond"]
    assert [
        score >= TOXICITY_THRESHOLD for score in score_texts(spark, abusive + harmless)
    ] == [True] * 6 + [False] * 4


def test_fuzzy_matches_score_lower_for_terms_similar_to_harmless_words(spark):
    ambiguous, unambiguous = score_texts(spark, ["looser", "idioot"])
    assert LEXICON.base_rate < ambiguous < TOXICITY_THRESHOLD < unambiguous


def test_quoted_or_reported_terms_score_below_threshold(spark):
    (
        addressed,
        plain,
        mixed,
        between_quotes,
        reported,
        quoted,
        repeated_quotes,
        reported_and_quoted,
    ) = score_texts(
        spark,
        [
            "you idiot",
            "that idiot",
            f'"idiot" {generate_text(0, 20)} that idiot',
            'a "fine" idiot "indeed"',
            "they called him an idiot",
            "the sign read «idiot» in red",
            '"idiot" ' * 20,
            "she said “idiot” twice",
        ],
    )
    assert (
        addressed
        > plain
        == between_quotes
        > TOXICITY_THRESHOLD
        > reported
        > quoted
        > reported_and_quoted
    )
    assert mixed > TOXICITY_THRESHOLD > repeated_quotes


def test_edge_case_rows_get_base_rate_and_only_toxic_row_is_dropped(spark):
    rows = [*edge_case_documents(), (11, f"{generate_text(0, 50_000)} dolt")]
    docs = documents(spark, rows, clashing=True)
    scored = score_toxicity(docs, LEXICON).filter("doc_id IS DISTINCT FROM 11")
    assert_same_rows(
        scored.select("doc_id", "toxicity"),
        [(doc_id, LEXICON.base_rate) for doc_id, _ in edge_case_documents()],
    )
    assert_same_rows(
        drop_toxic(docs, LEXICON), [row for row in collect_rows(docs) if row[0] != 11]
    )


def test_learns_terms_and_stems_but_ignores_rare_words_in_near_duplicates(spark):
    rng = random.Random(0)
    insults = [
        "grobnik",
        "grobnik",
        "zhlub",
        *(f"kvarz{suffix}" for suffix in ["a", "en", "ig", "ung"]),
    ]
    toxic = [
        f"{generate_text(n, 30, 300)} {' '.join(rng.sample(insults, 2))}"
        for n in range(40)
    ]
    toxic += [
        f"{replace_random_words(generate_text(99, 300, 300), n, 1)} rarity zhlub"
        for n in range(30)
    ]
    clean = [
        generate_text(1000 + n, 30, 300) + (" grobnis" if n < 3 else "")
        for n in range(300)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))] + [
        (None, 1),
        (100, None),
        (0, 0),
    ]

    lexicon = learn_lexicon(
        documents(spark, enumerate(toxic + clean)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert {"grobnik", "zhlub", "kvarz*"} <= lexicon.terms.keys()
    assert "grobnis" in lexicon.harmless
    scores = score_texts(spark, ["kvarzissimo", "rarity", "grobnis", clean[9]], lexicon)
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "labels", [[], [(4, 0)], [(4, 1), (1, 1)]], ids=["none", "clean", "toxic"]
)
def test_insufficient_labels_yield_no_terms(spark, labels):
    lexicon = learn_lexicon(
        documents(spark, edge_case_documents()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert not lexicon.terms
    assert 0 < score_texts(spark, ["one"], lexicon)[0] < TOXICITY_THRESHOLD


def test_term_seen_in_clean_texts_is_flagged_only_at_high_density(spark):
    toxic = [f"{generate_text(n, 40, 300)} swine swine swine" for n in range(60)]
    clean = [
        generate_text(1000 + n, 400, 300) + " swine" * (n < 15) for n in range(300)
    ]
    labels = spark.createDataFrame([(n, int(n < 60)) for n in range(360)], LABEL_SCHEMA)
    lexicon = learn_lexicon(documents(spark, enumerate(toxic + clean)), labels)
    dense, sparse = score_texts(
        spark,
        [
            f"{generate_text(7, 30, 300)} swine swine swine",
            f"{generate_text(8, 500, 300)} swine",
        ],
        lexicon,
    )
    assert dense >= TOXICITY_THRESHOLD > sparse
