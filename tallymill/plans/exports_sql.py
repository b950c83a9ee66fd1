"""DuckDB reference SQL for the reports in ``exports``."""

EXPORT_CATALOG_LINES = r"""
SELECT row_number() OVER (ORDER BY movie_id) AS pos,
       regexp_replace(concat(movie_id, chr(9), title, chr(9), genres), '[\r\n]', ' ', 'g') AS line
FROM movies"""

EXPORT_TAG_LINES = r"""
SELECT regexp_replace(concat(user_id, chr(9), movie_id, chr(9), tag_text, chr(9), tagged_at),
                      '[\r\n]', ' ', 'g') AS line
FROM movie_tags"""
