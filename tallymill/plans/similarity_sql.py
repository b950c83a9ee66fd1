"""DuckDB reference SQL for the reports in ``similarity``. Uses brute-force pairwise comparison, so keep inputs small."""

from tallymill.plans.shared_sql import LATEST_RATINGS_CTES

SIMILAR_MOVIES = f"""
WITH {LATEST_RATINGS_CTES},
measured AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS length FROM latest),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common,
           sum(a.rating * b.rating) / (a.length * b.length) AS similarity
    FROM measured AS a JOIN measured AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.length, b.length HAVING n_common >= 5)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id) AS pos,
       other_id, n_common, similarity
FROM pairs QUALIFY pos <= 10"""

CO_LIKED_RECOMMENDATIONS = f"""
WITH {LATEST_RATINGS_CTES},
neighbours AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS weight
    FROM liked AS a JOIN liked AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING weight >= 2
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY weight DESC, other_id) <= 20),
candidates AS (
    SELECT user_id, other_id AS movie_id, sum(weight)::BIGINT AS score
    FROM liked JOIN neighbours USING (movie_id) GROUP BY user_id, other_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos, movie_id, score
FROM candidates ANTI JOIN latest USING (user_id, movie_id) QUALIFY pos <= 10"""

CO_LIKED_MOVIE_RULES = f"""
WITH {LATEST_RATINGS_CTES},
held AS (
    SELECT user_id, [movie_id] AS if_movies FROM liked
    UNION ALL
    SELECT a.user_id, [a.movie_id, b.movie_id]
    FROM liked AS a JOIN liked AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id),
conditions AS (SELECT *, count(*) OVER (PARTITION BY if_movies) AS n_if FROM held QUALIFY n_if >= 10),
outcomes AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_then FROM liked)
SELECT if_movies, movie_id AS then_movie, count(*) AS n_users, n_users / n_if AS confidence,
       confidence / (n_then / (SELECT count(DISTINCT user_id) FROM liked)) AS lift
FROM conditions JOIN outcomes USING (user_id) WHERE NOT list_contains(if_movies, movie_id)
GROUP BY if_movies, movie_id, n_if, n_then HAVING n_users >= 10 AND confidence >= 0.25"""

SIMILAR_USERS = f"""
WITH {LATEST_RATINGS_CTES},
sets AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM latest QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       n_common / (a.size + b.size - n_common) AS jaccard
FROM sets AS a JOIN sets AS b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING 5 * n_common >= 3 * (a.size + b.size - n_common)"""
