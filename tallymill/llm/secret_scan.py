"""Credential detection and redaction, using a trigram index as a regex prefilter.

Like the corpus, the index is partitioned by document: each task indexes a batch of texts by the trigrams the
rules need, so there is no shuffle. A rule runs only on the candidate texts its trigram query selects. Rules with
no required trigram, such as the one for hexadecimal strings, scan every text.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallymill.llm.frames import with_arrow_columns, sanitize_text
from tallymill.llm.secret_rules import SECRET_RULES, SecretRule
from tallymill.llm.trigrams import TrigramIndex, build_trigram_query

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, in code points with ``end`` exclusive.

    Spans are sorted by start, then by rule order, and spans from different rules may overlap. Null or empty texts
    have no spans, and there is no limit on text length. Duplicate rows are kept, an existing ``secrets`` column
    is replaced, and empty input gives empty output. An assignment's span covers both its name and its value.
    """
    scanner = _Scanner(rules)
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        schema,
        lambda texts: [pa.array(scanner.scan(texts), _SPANS_TYPE)],
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    text_col: str = "text",
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace every secret with ``marker`` and add ``n_secrets``, the number of spans found.

    Overlapping or adjacent spans are merged into one marker. Texts without secrets, including nulls, are
    unchanged. For assignments, only the value is redacted.
    """
    scanner = _Scanner(rules, secret_only=True)

    def redact(texts: pa.Array) -> list[pa.Array]:
        matches = scanner.scan(texts)
        redacted = [
            _redact_spans(texts[i].as_py(), spans, marker) if spans else None
            for i, spans in enumerate(matches)
        ]
        fields = [
            pa.array(map(len, matches), pa.int64()),
            pa.array(redacted, pa.string()),
        ]
        return [pa.StructArray.from_arrays(fields, ["n_spans", "text"])]

    scanned = with_arrow_columns(
        docs,
        sanitize_text(text_col),
        "n_secrets struct<n_spans: long, text: string>",
        redact,
    )
    result = col("n_secrets")
    return scanned.withColumns(
        {text_col: coalesce(result["text"], text_col), "n_secrets": result["n_spans"]}
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule], secret_only: bool = False):
        self._secret_only = secret_only
        self._rules = [(rule, build_trigram_query(rule.pattern)) for rule in rules]
        self._trigrams = set().union(*(query.trigrams() for _, query in self._rules))

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        matches: list[list[Span]] = [[] for _ in strings]
        for rule, query in self._rules:
            for i in index.candidates(query).tolist():
                matches[i].extend(
                    (rule.kind, *span)
                    for span in rule.spans(strings[i], self._secret_only)
                )
        return [sorted(spans, key=lambda span: span[1]) for spans in matches]


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    segments, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*segments, text[cursor:]])
