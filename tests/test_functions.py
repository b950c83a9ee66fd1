"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit

from tallymill.functions import dates, fields, movies, numbers, words
from tests.fixtures import settings


def check(spark, expression, cases: dict, input_type: str = "string") -> None:
    """Assert that the expression maps each input in `cases` to its expected value, with ANSI mode on and off."""
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    for ansi in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert (
                dict(input_df.select("value", expression(col("value"))).collect())
                == cases
            )


def test_tokenizer_splits_only_on_space_tab_cr_lf_and_form_feed(spark):
    cases = {
        "dog dog cat cat owl cat": ["dog", "dog", "cat", "cat", "owl", "cat"],
        " Dog\tDOG  dog,\r\n\f": ["dog", "dog", "dog,"],
        "a\x0bb c\xa0d e　f": ["a\x0bb", "c\xa0d", "e　f"],
        "": [],
        None: None,
    }
    check(spark, words.words, cases)


def test_tokenizer_lowercases_unicode_without_normalizing(spark):
    check(
        spark,
        words.words,
        {"CAFÉ I": ["café", "i"], "É": ["é"], "ΟΔΟΣ Σ İ": ["οδος", "σ", "i̇"]},
    )


def test_has_special_detects_special_characters(spark):
    check(
        spark,
        words.has_special,
        {"abc123": False, "café": True, "a_b": True, "'hello'": True, "٣": True},
    )


def test_clean_phrase(spark):
    check(
        spark, words.clean_phrase, {" Very\t LONG ": "very long", " ": "", None: None}
    )


def test_integer_parsing(spark):
    valid = {
        "7": 7,
        " +7 ": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        spark,
        fields.whole_number,
        valid
        | dict.fromkeys(["", "3.0", "1e3", "7\t", "7\u2028", "+ 7", "３", str(2**63)]),
    )


def test_iso_date_requires_valid_yyyy_mm_dd(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2020-2-9",
        "2020-02-09 ",
        "2020-02-09T00",
        "2020",
        "",
    ]
    check(spark, fields.iso_date, valid | dict.fromkeys(invalid))


def test_key_value_splits_on_first_separator(spark):
    cases = {
        "a\tb\tc": ["a", "b\tc"],
        "solo": ["solo", ""],
        "": ["", ""],
        "\tv": ["", "v"],
        '"k"\t': ['"k"', ""],
    }
    check(spark, lambda line: array(*fields.split_key_value(line)), cases)


@pytest.mark.parametrize("sep", ["|", ".", "\\", "^", "]", "-", "&", " "])
def test_separators_are_treated_as_literals(spark, sep):
    line = sep.join(["a", "", f'"b{sep}c"'])
    check(
        spark,
        lambda value: fields.split_fields(value, sep),
        {line: ["a", "", '"b', 'c"']},
    )
    check(
        spark,
        lambda value: fields.split_quoted_fields(value, sep),
        {line: ["a", "", f'"b{sep}c"']},
    )


def test_join_fields_keeps_null_positions_and_replaces_newlines(spark):
    cases = {None: "a\t\t4.0", "x\r\ny\tz ": "a\tx  y\tz \t4.0"}
    check(spark, lambda value: fields.join_fields([lit("a"), value, lit(4.0)]), cases)


def test_week_and_month_start_use_utc(spark):
    monday = 1_609_718_400
    sunday_night = 1_609_718_399
    week_cases = {
        monday: date(2021, 1, 4),
        sunday_night: date(2020, 12, 28),
        0: date(1969, 12, 29),
    }
    check(spark, dates.week_start, week_cases, "bigint")
    check(
        spark,
        dates.month_start,
        {1_609_459_199: date(2020, 12, 1), 9_999_999_999: date(2286, 11, 1)},
        "bigint",
    )


def test_genre_list(spark):
    cases = {"B|A|B|| a": ["B", "A", " a"], "(no genres listed)": [], "": [], None: []}
    check(spark, movies.genre_list, cases)


def test_release_decade(spark):
    unknown_cases = dict.fromkeys(
        ["A (1995) cut", "A (95)", "A (1995)\n", "", None], "unknown"
    )
    check(
        spark,
        movies.release_decade,
        {"A (1995)": "1990s", "A (1980) (2004)  ": "2000s"} | unknown_cases,
    )


def test_safe_divide_returns_zero_for_zero_or_null_denominator(spark):
    check(
        spark,
        lambda denominator: numbers.safe_divide(lit(3), denominator),
        {4: 0.75, 0: 0.0, None: 0.0},
        "bigint",
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_long_checked_raises_on_overflow(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="64 bits"
    ):
        spark.range(1, 2).select(
            numbers.to_long_checked(numbers.to_wide_decimal("id") + (2**63 - 1))
        ).collect()


def test_tokenizer_is_unaffected_by_turkish_locale(spark):
    locale_class = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        check(
            spark,
            words.words,
            {"TITLE": ["title"], "TITLE É İ ΟΔΟΣ": ["title", "é", "i\u0307", "οδος"]},
        )
    finally:
        locale_class.setDefault(original_locale)
