"""Boundary-condition tests for reports, with hand-computed expected results. All rows are synthetic."""

from __future__ import annotations

from tallymill.plans import audits, charts, ratings, similarity, words
from tests.compare import assert_same_rows
from tests.made_up import NEW_YEAR_2021, make_line_rows, write_tables

FORTY_FIVE_DAYS = 45 * 86_400


def test_rating_is_late_only_when_over_45_days_behind_high_watermark(spark, tmp_path):
    watermark = NEW_YEAR_2021
    files = {
        "1.csv": [f"u,m,4,{watermark}", "u,m,4,5"],
        "2.csv": [f"u,m,no stars,{2 * watermark}"],
        "3.csv": [
            f"u,m,4,{watermark + 9}",
            f"u,m,4,{watermark - FORTY_FIVE_DAYS}",
            f"u,m,4,{watermark - FORTY_FIVE_DAYS - 1}",
        ],
    }
    report = audits.late_rating_report(
        spark, write_tables(tmp_path, rating_lines=make_line_rows(files))
    )
    assert_same_rows(
        report,
        [("1.csv", None, 2, 0, None), ("3.csv", watermark, 3, 1, FORTY_FIVE_DAYS + 1)],
    )


def test_previous_year_rank_can_exceed_chart_size_and_requires_ten_ratings(
    spark, tmp_path
):
    def make_ratings(
        movie_id: str, rating: float, rated_at: int, count: int = 10
    ) -> list[tuple]:
        return [("u", movie_id, rating, rated_at)] * count

    end_of_2020 = NEW_YEAR_2021 - 1
    start_of_2021 = NEW_YEAR_2021
    rating_rows = [
        row for n in range(31) for row in make_ratings(f"m{n}", 4.0, end_of_2020)
    ]
    rating_rows += make_ratings("climber", 1.0, end_of_2020) + make_ratings(
        "climber", 5.0, start_of_2021
    )
    rating_rows += make_ratings("newcomer", 5.0, end_of_2020, count=9) + make_ratings(
        "newcomer", 3.0, start_of_2021
    )
    movies = [(movie_id, None, None) for movie_id in {row[1] for row in rating_rows}]
    chart = charts.top_rated_per_year(
        spark, write_tables(tmp_path, ratings=rating_rows, movies=movies)
    )
    expected = [
        (2021, 1, "climber", None, 10, 5.0, 32),
        (2021, 2, "newcomer", None, 10, 3.0, None),
    ]
    assert_same_rows(chart.filter("rating_year = 2021 OR pos > 30"), expected)


def test_median_of_even_count_averages_middle_values(spark, tmp_path):
    ratings_by_movie = {"even": [1.0, 1.0, 4.0, 4.0], "one": [0.5]}
    rating_rows = [
        ("u", movie_id, value, 1)
        for movie_id, values in ratings_by_movie.items()
        for value in values
    ]
    expected = [
        ("even", 4, 2.5, 2.5, 1.5, [0, 2, 0, 0, 0, 0, 0, 2, 0, 0]),
        ("one", 1, 0.5, 0.5, 0.0, [1] + [0] * 9),
    ]
    assert_same_rows(
        ratings.movie_rating_distribution(
            spark, write_tables(tmp_path, ratings=rating_rows)
        ),
        expected,
    )


def test_association_rule_support_and_confidence_thresholds_are_inclusive(
    spark, tmp_path
):
    users_by_movie = {
        "a": range(40),
        "b": range(10),
        "c": range(100, 141),
        "d": range(100, 110),
        "e": range(101, 110),
    }
    rating_rows = [
        (str(user), movie_id, 4.0, 1)
        for movie_id, users in users_by_movie.items()
        for user in users
    ]
    expected = [
        (["a"], "b", 10, 0.25, 81 / 40),
        (["b"], "a", 10, 1.0, 81 / 40),
        (["d"], "c", 10, 1.0, 81 / 41),
    ]
    assert_same_rows(
        similarity.co_liked_movie_rules(
            spark, write_tables(tmp_path, ratings=rating_rows)
        ),
        expected,
    )


def test_old_word_shares_are_zero_when_counts_sum_to_zero(spark, tmp_path):
    counts = make_line_rows({"old": ["cat\t0", "owl\t0", "dog\t-4"]})
    text = make_line_rows({"new": ["Cat dog cat cat"]})
    shifts = words.word_share_shift(
        spark, write_tables(tmp_path, count_lines=counts, text_lines=text)
    )
    assert_same_rows(shifts, [("up", 1, "cat", 0.0, 0.75), ("up", 2, "dog", 0.0, 0.25)])
