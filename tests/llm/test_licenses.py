"""Tests for license detection. The notices are synthetic, based on each license's standard wording."""

from __future__ import annotations

import random
import re

import pytest

from tallymill.errors import BadInput
from tallymill.llm.license_rules import LICENSE_RULES, LicenseRule
from tallymill.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, plain_words

BSD_2_CLAUSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice. 2. Redistributions in binary form must reproduce the above copyright notice."""

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0"
    ],
    "the GNU Lesser\nGeneral Public License": ["lgpl"],
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3": ["agpl-3.0"],
    "CC BY-NC-SA 4.0, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa"
    ],
    "Either the MIT license or the ISC License. Tous droits réservés.": [
        "isc",
        "mit",
        "rights-reserved",
    ],
    BSD_2_CLAUSE_TEXT: ["bsd-2-clause"],
    f"{BSD_2_CLAUSE_TEXT} 3. No name may be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "The general public may submit license plates. Send a cc by noon, mit Gruß.": [],
    "MİT license, émit license": [],
}


def brute_force(text, rules):
    """Match every rule at every word with no prefilter, then compare all detection pairs for suppression."""
    words, detections = plain_words(text), []
    patterns = [re.compile(rule.pattern) for rule in rules]
    for start in range(len(words)):
        matches = enumerate(
            pattern.match(" ".join(words[start:])) for pattern in patterns
        )
        detections += [
            (rule_index, start, start + len(match[0].split(" ")))
            for rule_index, match in matches
            if match
        ]

    def is_suppressed_by(detection, other):
        span = set(range(*detection[1:]))
        other_span = set(range(*other[1:]))
        return bool(span & other_span) and (
            span < other_span or (not other_span < span and other[0] < detection[0])
        )

    return [
        (*detection, any(is_suppressed_by(detection, other) for other in detections))
        for detection in detections
    ]


def test_has_at_least_200_distinct_rules_with_keywords():
    assert len({rule.signature for rule in LICENSE_RULES}) == len(LICENSE_RULES) >= 200
    assert all(rule.lead and re.compile(rule.pattern) for rule in LICENSE_RULES)
    with pytest.raises(BadInput):
        LicenseRule("x", "licen[sc]e x", 1.0).lead


def test_notices_get_most_specific_labels(spark):
    result_df = scan_licenses(documents(spark, enumerate(NOTICES)))
    assert_same_rows(result_df.select("text", "licenses"), NOTICES.items())


def test_prefilter_and_local_suppression_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *(" ".join(rule.lead) for rule in LICENSE_RULES),
        *["license", "version 2.0", "3"] * 60,
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(60)]
    for row in scan_licenses(documents(spark, enumerate(texts))).collect():
        detections = [
            (match.rule, match.start, match.end, match.suppressed)
            for match in row.detections
        ]
        assert detections == brute_force(row.text, LICENSE_RULES)


def test_rule_priority_resolves_exact_and_partial_overlaps(spark):
    rules = [
        LicenseRule(*rule)
        for rule in [("bc", "b c", 0.5), ("ab", "a b", 0.9), ("twin", "b c", 1.0)]
    ]
    result_df = scan_licenses(documents(spark, [(1, "a b c"), (2, "a b, b c")]), rules)
    assert_same_rows(
        result_df.select("doc_id", "licenses", "confidence"),
        [(1, ["bc"], 0.5), (2, ["ab", "bc"], 0.9)],
    )


def test_handles_edge_case_documents_and_repeated_notices(spark):
    rows = [*edge_case_documents(), (11, "MIT license; " * 3000)]
    result_df = scan_licenses(documents(spark, rows, clashing=True))
    expected = [
        (doc_id, len(plain_words(text)), 3000 * (doc_id == 11), 0.8 * (doc_id == 11))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_words", "size(detections)", "confidence"),
        expected,
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    flagged_df = scan_licenses(spark.range(3).selectExpr("string(id) AS text")).where(
        "confidence > 0"
    )
    plan = flagged_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert len(re.findall(r"regexp_extract_all\((?!if|regexp_extract)", plan)) == 1
