"""Rule-based license detection using only Spark's built-in functions.

Each text is tokenized once. A keyword prefilter finds the positions where a rule could start, and only that
keyword's rules are evaluated there, so the cost per text is nearly independent of the number of rules. Overlapping
detections are then resolved by containment and priority. There is no shuffle, and no Python runs on executors.
"""

from __future__ import annotations

import json
import string
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    explode_outer,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallymill.llm.frames import sanitize_text
from tallymill.llm.license_rules import LICENSE_RULES, LicenseRule

# List characters individually: Java's regex engine checks them with one table lookup, but tests ranges sequentially.
_WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(0x80) if not chr(code).isalnum())
    + "]+"
)

_RULES_BY_KEYWORD_TYPE = "map<string, array<struct<rule: int, label: string, confidence: double, lead: string, re: string>>>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    text_col: str = "text",
    max_span: int = 160,
) -> DataFrame:
    """Add license detection columns to ``docs``. No signature may span more than ``max_span`` words.

    - ``n_words``: the word count. Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased.
    - ``detections``: all rule matches, ordered by start and priority, as (``rule``, ``label``, ``confidence``,
      ``start``, ``end``, ``suppressed``). ``rule`` is the index into ``rules``; earlier rules have higher priority.
      Word offsets are zero-based and ``end`` is exclusive. A detection is suppressed if a longer one contains it,
      or if a higher-priority one has the same span or partially overlaps it.
    - ``licenses``: the sorted, distinct labels of the unsuppressed detections.
    - ``confidence``: the highest confidence among the unsuppressed detections, or 0 if there are none.

    Null or empty text has no words, and runtime is linear in text length. Duplicate rows are preserved, existing
    columns with the output names are overwritten, and empty input produces an empty DataFrame.
    """

    def scan(words: Column) -> Column:
        detections = _let(
            _detections_by_word(words, rules, max_span),
            lambda matches: _resolve_overlaps(matches, max_span),
        )
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    # Wrap the scan in a generator so that the optimizer does not inline it into downstream filters and projections.
    tmp_col = f"_{uuid.uuid4().hex}"
    all_words = regexp_extract_all(sanitize_text(text_col), lit(_WORD), 0)
    scanned = docs.withColumn(tmp_col, explode_outer(transform(array(all_words), scan)))
    unsuppressed = F.filter(
        col(tmp_col)["detections"], lambda detection: ~detection["suppressed"]
    )
    output_cols = {
        "n_words": col(tmp_col)["n_words"],
        "detections": col(tmp_col)["detections"],
        "licenses": sort_array(array_distinct(unsuppressed["label"])),
        "confidence": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
    }
    return scanned.withColumns(output_cols).drop(tmp_col)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return transform(array(value), body)[0]


def _detections_by_word(
    words: Column, rules: Sequence[LicenseRule], max_span: int
) -> Column:
    """Return one array of detections for each word position where at least one match starts."""
    by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        entry = {
            "rule": rule_index,
            "label": rule.label,
            "confidence": rule.confidence,
            "re": rule.pattern,
        }
        by_keyword[rule.lead[0]].append(entry | {"lead": " ".join(rule.lead)})
    rule_map = from_json(lit(json.dumps(by_keyword)), _RULES_BY_KEYWORD_TYPE)

    def detect_at(start: Column) -> Column:
        def match_rule(snippet: Column, rule: Column) -> Column:
            n_matched = regexp_count(regexp_substr(snippet, rule["re"]), lit(" ")) + 1
            rule_fields = [
                rule[name].alias(name) for name in ("rule", "label", "confidence")
            ]
            return struct(
                *rule_fields, start.alias("start"), (start + n_matched).alias("end")
            )

        def apply_rules(snippet: Column) -> Column:
            candidates = F.filter(
                rule_map[lower(words[start])],
                lambda rule: snippet.startswith(rule["lead"]),
            )
            return F.filter(
                transform(candidates, lambda rule: match_rule(snippet, rule)),
                lambda m: m["end"] > start,
            )

        raw_snippet = array_join(F.slice(words, start + 1, max_span), " ")
        return _let(
            translate(raw_snippet, string.ascii_uppercase, string.ascii_lowercase),
            apply_rules,
        )

    keyword_positions = transform(
        words, lambda word, index: when(lower(word).isin(list(by_keyword)), index)
    )
    return F.filter(
        transform(array_compact(keyword_positions), detect_at),
        lambda matches: size(matches) > 0,
    )


def _resolve_overlaps(detections_by_word: Column, max_span: int) -> Column:
    """Flatten the detections and flag the suppressed ones. Only neighbors within ``max_span`` are compared."""

    def flag_suppressed(detection: Column, others: Column) -> Column:
        return detection.withField(
            "suppressed", exists(others, lambda other: _suppresses(other, detection))
        )

    def flag_group(group: Column, index: Column) -> Column:
        neighbors = flatten(
            F.slice(
                detections_by_word, greatest(index - max_span, lit(0)) + 1, 2 * max_span
            )
        )
        return _let(
            neighbors,
            lambda others: transform(
                group, lambda detection: flag_suppressed(detection, others)
            ),
        )

    return flatten(transform(detections_by_word, flag_group))


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["start"] < detection["end"]) & (detection["start"] < other["end"])
    contains = (other["start"] <= detection["start"]) & (
        detection["end"] <= other["end"]
    )
    is_contained = (detection["start"] <= other["start"]) & (
        other["end"] <= detection["end"]
    )
    return overlaps & when(
        contains == is_contained, other["rule"] < detection["rule"]
    ).otherwise(contains)
