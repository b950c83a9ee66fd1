"""Tests for the trigram index and secret scanning. All credentials are synthetic."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.queries import document_secrets
from tallymill.llm.secret_rules import SECRET_RULES
from tallymill.llm.secret_scan import find_secrets, redact_secrets
from tallymill.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, generate_text


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
SAMPLES = {
    "assign": f"API_Key: '{random_string(12)}'",
    "access": f"AKIA{random_string(16, UPPERCASE_ALPHANUMERIC)}",
    "hex": random_string(32, "0123456789abcdef"),
    "private_key": f"-----BEGIN EC PRIVATE KEY-----\n{random_string(64)}\n-----END EC PRIVATE KEY-----",
    "age_key": f"AGE-SECRET-KEY-1{random_string(58, UPPERCASE_ALPHANUMERIC)}",
    "jwt": f"eyJ{random_string(20)}.eyJ{random_string(21)}.{random_string(22)}",
    "bearer": f"Bearer {random_string(30)}",
    "basic_auth": f"Authorization: Basic {random_string(20)}",
    "url_password": f"ftp://ada:{random_string(9)}@example.com",
    "named_key": f"signing-key = {random_string(24)}",
    "aws_session": f"ASIA{random_string(16, UPPERCASE_ALPHANUMERIC)}",
    "azure_storage": f"AccountKey={random_string(86)}==",
    "google_api": f"AIza{random_string(35)}",
    "google_oauth": f"ya29.{random_string(30)}",
    "github": f"ghp_{random_string(36)}",
    "gitlab": f"glpat-{random_string(20)}",
    "slack": f"xoxb-{random_string(20)}",
    "slack_webhook": f"hooks.slack.com/services/{random_string(40)}",
    "stripe": f"sk_test_{random_string(24)}",
    "sendgrid": f"SG.{random_string(22)}.{random_string(43)}",
    "npm": f"npm_{random_string(36)}",
    "pypi": f"pypi-AgE{random_string(60)}",
    "hugging_face": f"hf_{random_string(34)}",
    "service_key": f"sk-{random_string(48)}",
}

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "ab",
            "abc",
            "cBa",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            "é",
            r"\b",
            "(?i:abC)",
            "(?=b)",
        ]
    ),
    lambda subpatterns: st.one_of(
        st.lists(subpatterns, min_size=2, max_size=4).map("".join),
        st.lists(subpatterns, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.builds(
            "(?:{}){}".format,
            subpatterns,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}", "{0}"]),
        ),
    ),
    max_leaves=6,
)


def candidates(pattern: str, texts: list[str]) -> list[int]:
    query = build_trigram_query(pattern)
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .candidates(query)
        .tolist()
    )


@settings(deadline=None, max_examples=300)
@given(PATTERNS)
def test_index_has_no_false_negatives(pattern):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "b", "c", "ab", "abc", "cBa", "ABC", "é", " "], k=n % 7)
        )
        for n in range(400)
    ]
    assert {
        n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= set(candidates(pattern, texts))


def test_index_prunes_candidates_unless_pattern_has_no_required_trigram():
    texts = ["a token", "tok", "en", "APIKEY", "api key", ""]
    assert candidates("(token|api_?key)=?", texts) == [0, 3]
    assert candidates("to|token", texts) == list(range(6))
    assert [
        rule.kind
        for rule in SECRET_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_indexed_scan_matches_full_scan_for_every_rule(spark):
    assert list(SAMPLES) == [rule.kind for rule in SECRET_RULES]
    rows = [(100 + n, f"é😀 {sample} end") for n, sample in enumerate(SAMPLES.values())]
    rows += [
        *edge_case_documents(),
        (11, f"{generate_text(0, 50_000)} {' '.join(SAMPLES.values())}"),
    ]
    for row in find_secrets(documents(spark, rows, clashing=True)).collect():
        expected = [
            (rule.kind, *span)
            for rule in SECRET_RULES
            for span in rule.spans(row.text or "")
        ]
        assert list(map(tuple, row.secrets)) == sorted(
            expected, key=lambda span: span[1]
        )
        assert (row.doc_id or 0) < 100 or list(SAMPLES)[row.doc_id - 100] in {
            span.kind for span in row.secrets
        }


def test_spans_use_code_point_offsets_and_short_matches_consume_input(spark):
    texts = [
        f'😀 token = "{"ab" * 12}"',
        "token=token: abcdefg",
        "passwd:12345",
        "ſecret=abcdefg",
    ]
    texts.append(f"{'f' * 23} AKIA{'X' * 15}")
    spans_df = find_secrets(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert_same_rows(spans_df, [(0, "assign", 2, 35), (0, "hex", 11, 35)])


def test_report_hashes_full_assignment_spans(spark, tmp_path):
    texts = [
        f"é PassWd: '{'0a' * 12}' AKIA{'X' * 16}",
        "my_apikey=abcdef token=short",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = [
        (0, 1, 1, 1, "assign:2:35,hex:11:35,access:37:57"),
        (1, 1, 0, 0, "assign:3:16"),
        (2, 0, 0, 0, ""),
    ]
    expected = [
        (*counts, sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in findings
    ]
    assert_same_rows(document_secrets(spark, str(tmp_path)), expected)


def test_redaction_covers_overlapping_spans_and_preserves_clean_texts(spark):
    rows = [
        *edge_case_documents(),
        (11, f"{'f' * 24} é token={'ab' * 12}x, then secret:hunter22"),
    ]
    redacted = redact_secrets(documents(spark, rows, clashing=True))
    expected = [(*row, 0) for row in edge_case_documents()] + [
        (11, "[SECRET] é token=[SECRET], then secret:[SECRET]", 4)
    ]
    assert_same_rows(redacted.select("doc_id", "text", "n_secrets"), expected)
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()
