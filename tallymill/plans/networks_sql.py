"""DuckDB reference SQL for the only report in ``networks`` that can be expressed exactly in SQL."""

from tallymill.plans.shared_sql import VALID_RATINGS_CTE

DUPLICATE_MOVIE_GROUPS = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
linked AS (
    SELECT a.movie_id, b.movie_id AS other_id
    FROM movie_links AS a JOIN movie_links AS b USING (archive_id) WHERE archive_id <> ''
    UNION
    SELECT a.movie_id, b.movie_id FROM movie_links AS a JOIN movie_links AS b USING (index_id)),
reached AS (
    SELECT movie_id, movie_id AS other_id FROM movie_links
    UNION
    SELECT reached.movie_id, linked.other_id FROM reached JOIN linked ON linked.movie_id = reached.other_id),
members AS (SELECT movie_id, min(other_id) AS group_id FROM reached GROUP BY movie_id)
SELECT * FROM members
JOIN (SELECT group_id, count(DISTINCT movie_id) AS group_size, count(rating) AS group_ratings,
             coalesce(avg(rating), 0) AS group_avg
      FROM members LEFT JOIN valid USING (movie_id) GROUP BY group_id) USING (group_id)"""
