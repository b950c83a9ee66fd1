"""DuckDB reference SQL for the reports in ``ratings``."""

from tallymill.plans.shared_sql import (
    LATEST_RATINGS_CTES,
    MOVIE_GENRES_CTE,
    RATING_DATE_EXPR,
    VALID_RATINGS_CTE,
)

TAGGED_UNION_MOVIE_INPUTS = """
SELECT 'M' AS source_tag, movie_id, title, NULL::DOUBLE AS rating FROM movies
UNION ALL SELECT 'R', movie_id, NULL, rating FROM ratings"""

LATEST_RATING_PER_USER_MOVIE = f"""
WITH {LATEST_RATINGS_CTES}
SELECT * FROM latest
JOIN (SELECT user_id, movie_id, count(*) AS n_versions FROM valid GROUP BY ALL) USING (user_id, movie_id)"""

USER_AVERAGES = f"WITH {VALID_RATINGS_CTE} SELECT user_id, avg(rating) AS avg_rating FROM valid GROUP BY user_id"

CATALOG_AVERAGES = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, title, coalesce(sum(rating) / count(rating), 0) AS avg_rating
FROM movies LEFT JOIN valid USING (movie_id) GROUP BY ALL"""

MOVIE_AVERAGES_WITH_ORPHANS = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, title, movies.movie_id IS NOT NULL AS in_catalog,
       count(rating) AS n_ratings, coalesce(avg(rating), 0) AS avg_rating
FROM movies FULL JOIN valid USING (movie_id) GROUP BY ALL"""

_RANKED_RATINGS_CTES = f"""{VALID_RATINGS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS place
    FROM valid)"""

_HISTORY_AGGREGATES = """count(*) AS n_ratings, list(movie_id ORDER BY place) AS movie_ids,
       list(rating ORDER BY place) AS stars, list(rated_at ORDER BY place) AS rated_ats"""

USER_RATING_HISTORY = f"WITH {_RANKED_RATINGS_CTES} SELECT user_id, {_HISTORY_AGGREGATES} FROM placed GROUP BY user_id"

USER_RATING_HISTORY_PAGES = f"""
WITH {_RANKED_RATINGS_CTES} SELECT user_id, (place - 1) // 100 + 1 AS page_no, {_HISTORY_AGGREGATES} FROM placed GROUP BY ALL"""

_STAR_COUNTS = ", ".join(
    f"count(*) FILTER (rating * 2 = {half_stars})" for half_stars in range(1, 11)
)

MOVIE_RATING_DISTRIBUTION = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, median(rating) AS median_rating,
       stddev_pop(rating) AS stddev_rating, [{_STAR_COUNTS}] AS star_counts
FROM valid GROUP BY movie_id"""

MOVIE_RUNNING_AVERAGE = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, month_start, count(*) AS n_ratings, avg(rating) AS avg_rating,
       (sum(count(*)) OVER so_far)::BIGINT AS cum_ratings,
       sum(sum(rating)) OVER so_far / cum_ratings AS cum_avg_rating
FROM (SELECT *, date_trunc('month', {RATING_DATE_EXPR})::DATE AS month_start FROM valid)
GROUP BY movie_id, month_start WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)"""

_GENRE_DECADE_AGGREGATES = """count(DISTINCT movie_id) AS n_movies, count(rating) AS n_ratings,
       coalesce(avg(rating), 0) AS avg_rating"""

GENRE_DECADE_AVERAGES = rf"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
rated AS (
    SELECT movie_id, rating,
           if(regexp_matches(title, '\([0-9]{{4}}\) *$'), rtrim(title, ' ')[-5:-3] || '0s', 'unknown') AS decade
    FROM movies LEFT JOIN valid USING (movie_id))
SELECT genre, decade, {_GENRE_DECADE_AGGREGATES} FROM rated JOIN movie_genres USING (movie_id) GROUP BY genre, ROLLUP (decade)
UNION ALL
SELECT NULL, decade, {_GENRE_DECADE_AGGREGATES} FROM rated GROUP BY ROLLUP (decade)"""

USER_RATING_PROFILE = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
favourites AS (
    SELECT user_id, genre AS top_genre FROM valid JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at, top_genre
FROM valid LEFT JOIN favourites USING (user_id) GROUP BY ALL"""
