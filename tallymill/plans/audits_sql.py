"""DuckDB reference SQL for the reports in ``audits``."""

from tallymill.plans.shared_sql import (
    COUNTS_CTES,
    INGESTED_MOVIES_CTES,
    INGESTED_RATINGS_CTES,
    DEPARTMENTS_CTES,
    EMPLOYEES_CTES,
)

_STATUS_CTES = f"""{COUNTS_CTES}, {INGESTED_MOVIES_CTES}, {INGESTED_RATINGS_CTES},
checked (dataset, file_name, line_no, line, header, shaped, valued) AS (
    SELECT 'count_lines', file_name, line_no, line, NULL, contains(line, chr(9)), cnt IS NOT NULL
    FROM count_fields
    UNION ALL
    SELECT 'employee_lines', file_name, line_no, line, NULL, len(string_split(line, ',')) >= 7, true
    FROM employee_lines
    UNION ALL
    SELECT 'department_lines', file_name, line_no, line, NULL, contains(line, ','), true
    FROM department_lines
    UNION ALL
    SELECT 'movie_lines', file_name, line_no, line, 'movieId', well_formed, f[1] <> ''
    FROM movie_fields
    UNION ALL
    SELECT 'rating_lines', file_name, line_no, line, 'userId', len(f) = 4, rating IS NOT NULL
    FROM rating_fields LEFT JOIN delivered_ratings USING (file_name, line_no)),
statuses AS (
    SELECT *, CASE WHEN line = '' THEN 'blank' WHEN starts_with(line, header || ',') THEN 'header'
                   WHEN NOT shaped THEN 'bad_shape' WHEN NOT valued THEN 'bad_value' ELSE 'ok' END AS status
    FROM checked)"""

INPUT_VALIDATION_REPORT = f"""
WITH {_STATUS_CTES} SELECT dataset, file_name, status, count(*) AS n_lines FROM statuses GROUP BY ALL"""

REJECTED_LINES = f"""
WITH {_STATUS_CTES}
SELECT dataset, file_name, line_no, line, status FROM statuses
WHERE (status IN ('bad_shape', 'bad_value') OR status = 'blank' AND header IS NULL) AND line IS DISTINCT FROM header
  AND NOT (dataset = 'movie_lines' AND split_part(line, ',', 1) = '"movieId"')"""

RAW_RATING_FIELDS = f"""
WITH {INGESTED_RATINGS_CTES}
SELECT file_name, line_no, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating, f[4] AS rated_at
FROM rating_fields WHERE f[1] <> 'userId'"""

DEPARTMENT_KEY_AUDIT = f"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES}
SELECT dept_no, count(emp_no) AS n_employee_lines, count(DISTINCT emp_no) AS n_employees,
       count(*) - count(emp_no) AS n_department_lines,
       coalesce(n_employee_lines / nullif((SELECT count(*) FROM employees), 0), 0) AS line_share,
       CASE WHEN n_department_lines = 0 THEN 'missing' WHEN n_department_lines > 1 THEN 'repeated'
            WHEN n_employee_lines = 0 THEN 'unused' ELSE 'ok' END AS status
FROM (SELECT dept_no, emp_no FROM employees UNION ALL SELECT dept_no, NULL FROM departments)
GROUP BY dept_no"""

MOVIE_KEY_AUDIT = """
SELECT movie_id, issue, count(*) AS n_rows
FROM (SELECT movie_id, 'rated_not_listed' AS issue FROM ratings
      UNION ALL SELECT movie_id, 'tagged_not_listed' FROM movie_tags
      UNION ALL SELECT movie_id, 'linked_not_listed' FROM movie_links)
ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT movie_id, 'no_activity', 0
FROM movies ANTI JOIN ratings USING (movie_id) ANTI JOIN movie_tags USING (movie_id)
UNION ALL
SELECT movie_id, 'no_link', 0 FROM movies ANTI JOIN movie_links USING (movie_id)"""

SHARED_TITLE_AUDIT = """
SELECT *, count(*) OVER (PARTITION BY title) AS n_movies
FROM (SELECT coalesce(title, '') AS title, movie_id FROM movies) QUALIFY n_movies > 1"""

_KEY_COLUMNS = [
    ("ratings", "ratings", ["user_id", "movie_id"]),
    ("movie_tags", "movie_tags", ["user_id", "movie_id"]),
    ("movie_links", "movie_links", ["archive_id", "index_id"]),
    ("employee_lines", "employees", ["emp_no", "dept_no"]),
]
_KEY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, '{key}' AS key_column, {key}::VARCHAR AS key_value FROM {table}"
    for dataset, table, keys in _KEY_COLUMNS
    for key in keys
)

HOT_KEY_REPORT = f"""
WITH {EMPLOYEES_CTES}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY dataset, key_column) AS row_share
FROM (SELECT *, count(*) AS n_rows FROM ({_KEY_VALUES_SQL}) GROUP BY ALL) QUALIFY row_share >= 0.01"""

LATE_RATING_REPORT = f"""
WITH {INGESTED_RATINGS_CTES},
marks AS (
    SELECT file_name,
           (SELECT max(rated_at) FROM delivered_ratings WHERE file_name < files.file_name) AS mark_at
    FROM (SELECT DISTINCT file_name FROM delivered_ratings) AS files)
SELECT file_name, mark_at, count(*) AS n_good, count(*) FILTER (mark_at - rated_at > 3888000) AS n_late,
       max(mark_at - rated_at) FILTER (mark_at - rated_at > 3888000) AS max_late_seconds
FROM delivered_ratings JOIN marks USING (file_name) GROUP BY ALL"""

KEY_REPAIR_SUGGESTIONS = rf"""
WITH {EMPLOYEES_CTES}, {DEPARTMENTS_CTES},
keys AS (
    SELECT *, regexp_replace(lower(trim(key_value, ' ')), '0*([0-9]+)', '\1', 'g') AS loose FROM (
        SELECT 'department' AS kind, 'employee_lines' AS dataset, dept_no AS key_value FROM employees
        UNION ALL SELECT 'department', NULL, dept_no FROM departments
        UNION ALL SELECT 'movie', 'ratings', movie_id FROM ratings
        UNION ALL SELECT 'movie', 'movie_tags', movie_id FROM movie_tags
        UNION ALL SELECT 'movie', NULL, movie_id FROM movies)
    WHERE key_value IS NOT NULL),
listed AS (SELECT DISTINCT kind, key_value, loose FROM keys WHERE dataset IS NULL),
meant AS (SELECT kind, loose, min(key_value) AS suggested_key FROM listed GROUP BY kind, loose HAVING count(*) = 1)
SELECT dataset, key_value, count(*) AS n_rows, suggested_key
FROM keys ANTI JOIN listed USING (kind, key_value) LEFT JOIN meant USING (kind, loose)
GROUP BY dataset, key_value, suggested_key"""
