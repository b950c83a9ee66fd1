"""DuckDB reference SQL for the reports in ``trends``."""

from tallymill.plans.shared_sql import (
    LATEST_RATINGS_CTES,
    RATING_DATE_EXPR,
    VALID_RATINGS_CTE,
)

USER_RETENTION_COHORTS = f"""
WITH {VALID_RATINGS_CTE},
active AS (SELECT user_id, date_trunc('month', {RATING_DATE_EXPR})::DATE AS month FROM valid),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later,
       count(DISTINCT user_id) AS n_users, n_users / size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, size"""

RATING_REVISIONS = f"""
WITH {VALID_RATINGS_CTE},
steps AS (
    SELECT lag(rating) OVER pair AS from_rating, rating AS to_rating, rated_at - lag(rated_at) OVER pair AS wait
    FROM valid WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY rated_at, rating))
SELECT from_rating, to_rating, count(*) AS n_revisions, avg(wait) / 86400 AS avg_days
FROM steps WHERE from_rating <> to_rating GROUP BY from_rating, to_rating"""

RATING_SURGES = f"""
WITH {LATEST_RATINGS_CTES},
dated AS (SELECT movie_id, {RATING_DATE_EXPR} AS day, rating FROM latest),
days AS (SELECT movie_id, day, count(*) AS n_ratings, avg(rating) AS avg_rating FROM dated GROUP BY movie_id, day)
SELECT days.*, count(dated.rating) AS n_before, avg(dated.rating) AS avg_before
FROM days LEFT JOIN dated ON dated.movie_id = days.movie_id AND days.day - dated.day BETWEEN 1 AND 28
WHERE n_ratings >= 3
GROUP BY days.movie_id, days.day, n_ratings, avg_rating HAVING 28 * n_ratings > 5 * n_before"""
