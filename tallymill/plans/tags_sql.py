"""DuckDB reference SQL for the reports in ``tags``."""

from tallymill.plans.shared_sql import MOVIE_GENRES_CTE, VALID_RATINGS_CTE, tokenize_sql

TAGS_IN_TIME_ORDER = """
SELECT * FROM movie_tags
ORDER BY movie_id NULLS FIRST, tagged_at NULLS FIRST, user_id NULLS FIRST, tag_text NULLS FIRST"""

TOP_TAG_WORDS_PER_GENRE = f"""
WITH {MOVIE_GENRES_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word) AS pos, word,
       count(*) AS cnt, count(DISTINCT movie_id) AS n_movies
FROM (SELECT movie_id, unnest({tokenize_sql("tag_text")}) AS word FROM movie_tags)
JOIN movie_genres USING (movie_id) GROUP BY genre, word QUALIFY pos <= 30"""

TOP_TAGS_PER_MOVIE = f"""
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY count(DISTINCT user_id) DESC, clean_tag) AS pos,
       title, clean_tag, count(DISTINCT user_id) AS n_users
FROM (SELECT *, array_to_string({tokenize_sql("tag_text")}, ' ') AS clean_tag FROM movie_tags)
JOIN movies USING (movie_id) WHERE user_id IS NOT NULL AND clean_tag <> ''
GROUP BY movie_id, title, clean_tag QUALIFY pos <= 5"""

RATING_AT_TAG_TIME = f"""
WITH {VALID_RATINGS_CTE}
SELECT tag.user_id, tag.movie_id, tag_text, tagged_at, rating, rated_at
FROM (SELECT *, row_number() OVER () AS tag_no FROM movie_tags) AS tag
LEFT JOIN valid ON valid.user_id = tag.user_id AND valid.movie_id = tag.movie_id AND rated_at <= tagged_at
QUALIFY row_number() OVER (PARTITION BY tag_no ORDER BY rated_at DESC, rating DESC) = 1"""
