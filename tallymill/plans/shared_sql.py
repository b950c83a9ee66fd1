"""The library's tokenization, line parsing and rating rules, reimplemented as DuckDB common table expressions.

The reference SQL for the reports is built from these fragments. It prioritizes readability over performance and
shares no code with the DataFrame implementations it validates.
"""


def tokenize_sql(text_expr: str) -> str:
    """Return a SQL expression that splits text on whitespace into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text_expr}), '[^ \t\n\r\f]+')"


def parse_date_sql(text_expr: str) -> str:
    """Return a SQL expression that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    has_valid_format = f"regexp_full_match({text_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text_expr} >= '0001'"
    return f"CASE WHEN {has_valid_format} THEN try_cast({text_expr} AS DATE) END"


HAS_SPECIAL_EXPR = "regexp_matches(word, '[^a-zA-Z0-9]')"

VALID_RATING_LITERALS = "('0.5', '1', '1.0', '1.5', '2', '2.0', '2.5', '3', '3.0', '3.5', '4', '4.0', '4.5', '5', '5.0')"

TEXT_WORDS_CTE = f"text_words AS (SELECT file_name, line_no, unnest({tokenize_sql('line')}) AS word FROM text_lines)"

TEXT_COUNTS_CTES = f"{TEXT_WORDS_CTE}, text_counts AS (SELECT word, count(*) AS cnt FROM text_words GROUP BY word)"

COUNTS_CTES = r"""
count_fields AS (
    SELECT *, split_part(line, chr(9), 1) AS word,
           try_cast(regexp_extract(line, '^[^\t]*\t *([+-]?[0-9]+) *$', 1) AS BIGINT) AS cnt
    FROM count_lines),
counts AS (SELECT word, cnt FROM count_fields WHERE cnt IS NOT NULL)"""

EMPLOYEES_CTES = f"""
employees AS (
    SELECT file_name, line_no, f[1] AS emp_no, {parse_date_sql("f[2]")} AS birth_date, f[3] AS first_name,
           f[4] AS last_name, f[5] AS gender, {parse_date_sql("f[6]")} AS hire_date, f[7] AS dept_no
    FROM (SELECT *, string_split(line, ',') AS f FROM employee_lines) WHERE len(f) >= 7),
staff AS (
    SELECT * FROM employees
    QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY file_name DESC, line_no DESC) = 1)"""

DEPARTMENTS_CTES = """
departments AS (
    SELECT file_name, line_no, f[1] AS dept_no, f[2] AS dept_name
    FROM (SELECT *, string_split(line, ',') AS f FROM department_lines) WHERE len(f) >= 2),
department_names AS (
    SELECT dept_no, dept_name FROM departments
    QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY file_name DESC, line_no DESC) = 1)"""

_THREE_CSV_FIELDS_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 3) + "$"

INGESTED_MOVIES_CTES = f"""
movie_fields AS (
    SELECT *, regexp_matches(line, '{_THREE_CSV_FIELDS_PATTERN}') AS well_formed,
           [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN [regexp_extract(line, '{_THREE_CSV_FIELDS_PATTERN}', 1),
                        regexp_extract(line, '{_THREE_CSV_FIELDS_PATTERN}', 2),
                        regexp_extract(line, '{_THREE_CSV_FIELDS_PATTERN}', 3)]] AS f
    FROM movie_lines),
delivered_movies AS (
    SELECT file_name, line_no, f[1] AS movie_id, f[2] AS title, f[3] AS genres
    FROM movie_fields WHERE well_formed AND f[1] NOT IN ('', 'movieId')),
last_movies AS (
    SELECT movie_id, title, genres FROM delivered_movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1)"""

INGESTED_RATINGS_CTES = f"""
rating_fields AS (SELECT *, string_split(line, ',') AS f FROM rating_lines),
delivered_ratings AS (
    SELECT file_name, line_no, f[1] AS user_id, f[2] AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rated_at
    FROM rating_fields
    WHERE len(f) = 4 AND f[1] NOT IN ('', 'userId') AND f[2] <> '' AND f[3] IN {VALID_RATING_LITERALS}
      AND regexp_full_match(f[4], '[0-9]{{1,10}}'))"""

VALID_RATINGS_CTE = """
valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))"""

LATEST_RATINGS_CTES = f"""{VALID_RATINGS_CTE},
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
liked AS (SELECT user_id, movie_id FROM latest WHERE rating >= 4)"""

MOVIE_GENRES_CTE = """
movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)'))"""

RATING_DATE_EXPR = "CAST(make_timestamp(rated_at * 1000000) AS DATE)"
