"""DuckDB reference SQL for the reports in ``charts``."""

from tallymill.plans.ratings_sql import CATALOG_AVERAGES
from tallymill.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    RATING_DATE_EXPR,
    VALID_RATINGS_CTE,
)

_MOVIE_STATS_COLUMNS = (
    "movie_id, title, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating"
)

TOP_RATED_MOVIES = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS pos, *
FROM ({CATALOG_AVERAGES}) QUALIFY pos <= 30"""

TOP_DISTINCT_AVERAGES = f"""
SELECT dense_rank() OVER (ORDER BY avg_rating DESC) AS pos, * FROM ({CATALOG_AVERAGES})
QUALIFY pos <= 30 AND movie_id = max(movie_id) OVER (PARTITION BY avg_rating)"""

TOP_RATED_WEIGHTED = f"""
WITH {VALID_RATINGS_CTE}, listed AS (SELECT * FROM valid JOIN movies USING (movie_id))
SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS pos, *
FROM (SELECT {_MOVIE_STATS_COLUMNS},
             (sum(rating) + 25 * (SELECT sum(rating) / count(*) FROM listed)) / (count(*) + 25) AS score
      FROM listed GROUP BY movie_id, title)
QUALIFY pos <= 30"""

TOP_RATED_PER_GENRE = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS pos,
       movie_id, title, n_ratings, avg_rating
FROM (SELECT {_MOVIE_STATS_COLUMNS} FROM valid JOIN movies USING (movie_id) GROUP BY ALL)
JOIN movie_genres USING (movie_id) WHERE n_ratings >= 10 QUALIFY pos <= 30"""

TOP_RATED_PER_YEAR = f"""
WITH {VALID_RATINGS_CTE},
ranked AS (
    SELECT rating_year, row_number() OVER (PARTITION BY rating_year ORDER BY avg_rating DESC, movie_id) AS pos,
           movie_id, title, n_ratings, avg_rating
    FROM (SELECT year({RATING_DATE_EXPR})::INTEGER AS rating_year, {_MOVIE_STATS_COLUMNS}
          FROM valid JOIN movies USING (movie_id) GROUP BY ALL)
    WHERE n_ratings >= 10)
SELECT this.*, earlier.pos AS prev_pos FROM ranked AS this
LEFT JOIN ranked AS earlier ON earlier.movie_id = this.movie_id AND earlier.rating_year = this.rating_year - 1
WHERE this.pos <= 30"""
