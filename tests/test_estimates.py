"""Tests comparing approximate aggregations and samples with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from tallymill.operators.sampling import sample_per_group
from tallymill.plans import estimates
from tallymill.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    RATING_DATE_EXPR,
    TEXT_COUNTS_CTES,
    TEXT_WORDS_CTE,
    VALID_RATINGS_CTE,
)
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the last column is within 5% or 2 (exact for zero) and all other columns are equal."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - value) <= max(2, 0.05 * value)
        for key, value in exact.items()
    )
    assert all(estimated[key] == 0 for key, value in exact.items() if value == 0)


def test_approx_vocabulary_size_is_within_tolerance(spark, tables):
    exact_sql = f"""
        WITH {TEXT_WORDS_CTE}
        SELECT file_name, count(word), count(DISTINCT word)
        FROM (SELECT DISTINCT file_name FROM text_lines) LEFT JOIN text_words USING (file_name)
        GROUP BY ROLLUP (file_name)"""
    assert_estimates_close(
        collect_rows(estimates.approx_vocabulary_size(spark, tables)),
        fetch_sql_rows(tables, exact_sql),
    )


def test_approx_distinct_raters_uses_stored_summaries(spark, tables, tmp_path):
    exact_sql = f"""
        WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}
        SELECT genre, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime({RATING_DATE_EXPR}, '%Y-%m'), strftime({RATING_DATE_EXPR}, '%Y'), 'all']) AS period
              FROM valid JOIN movie_genres USING (movie_id))
        GROUP BY ALL"""
    rater_counts = estimates.approx_distinct_raters(
        spark, tables, summaries=str(tmp_path / "monthly")
    )
    assert_estimates_close(
        collect_rows(rater_counts), fetch_sql_rows(tables, exact_sql)
    )
    assert all("/monthly/" in path for path in rater_counts.inputFiles())


@pytest.mark.parametrize("min_share", [0.001, 0.02])
def test_approx_frequent_words_are_within_error_bounds(spark, tables, min_share):
    counts = dict(fetch_sql_rows(tables, f"WITH {TEXT_COUNTS_CTES} FROM text_counts"))
    n_total = sum(counts.values())
    actual = collect_rows(estimates.approx_frequent_words(spark, tables, min_share))
    assert {word for word, _, _ in actual} >= {
        word for word, count in counts.items() if count >= min_share * n_total
    }
    for word, estimate, total in actual:
        assert total == n_total
        assert counts[word] >= min_share / 2 * n_total
        assert abs(estimate - counts[word]) <= min_share / 4 * n_total


def test_approx_percentiles_are_within_rank_error_bounds(spark, tables):
    exact_sql = f"""
        WITH {VALID_RATINGS_CTE}
        SELECT measure, list(value ORDER BY value) FROM (
            SELECT 'movie_average' AS measure, sum(rating) / count(*) AS value FROM valid GROUP BY movie_id
            UNION ALL SELECT 'ratings_per_movie', count(*) FROM valid GROUP BY movie_id
            UNION ALL SELECT 'ratings_per_user', count(*) FROM valid GROUP BY user_id)
        GROUP BY measure"""
    sorted_values = dict(fetch_sql_rows(tables, exact_sql))
    actual = collect_rows(estimates.approx_rating_percentiles(spark, tables))
    assert sorted(row[:2] for row in actual) == [
        (name, pct) for name in sorted(sorted_values) for pct in estimates.PERCENTILES
    ]
    for measure, pct, n_values, estimate in actual:
        assert n_values == len(sorted_values[measure])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values[measure], start=1)
            if value == estimate
        ]
        assert any(
            abs(rank - n_values * pct / 100) <= 0.002 * n_values + 1 for rank in ranks
        )


def group_by_movie(ratings: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in ratings:
        groups[row[1]].append(row)
    return groups


def test_per_movie_samples_have_expected_size_and_are_representative(spark, tables):
    population = group_by_movie(
        fetch_sql_rows(tables, f"WITH {VALID_RATINGS_CTE} FROM valid")
    )
    samples = group_by_movie(
        collect_rows(estimates.sample_ratings_per_movie(spark, tables))
    )
    assert samples.keys() == population.keys()
    for movie_id, rows in population.items():
        assert len(samples[movie_id]) == min(100, len(rows))
        assert Counter(samples[movie_id]) <= Counter(rows)
        for column in (2, 3):
            values = [row[column] for row in rows]
            assert abs(
                fmean(row[column] for row in samples[movie_id]) - fmean(values)
            ) <= 0.4 * pstdev(values)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(600).selectExpr("id % 3 AS key", "id % 50 AS value")
    baseline = collect_rows(sample_per_group(df, "key", 20, seed=1))
    assert_same_rows(sample_per_group(df.repartition(7), "key", 20, seed=1), baseline)
    assert Counter(collect_rows(sample_per_group(df, "key", 20, seed=2))) != Counter(
        baseline
    )


def test_duplicates_are_sampled_at_same_rate_as_distinct_rows(spark):
    df = spark.range(40_000).selectExpr(
        "id DIV 100 AS key", "IF(id % 100 < 30, -1, id) AS value"
    )
    sample = collect_rows(sample_per_group(df, "key", 20))
    assert fmean(value == -1 for _, value in sample) == pytest.approx(0.3, abs=0.02)
