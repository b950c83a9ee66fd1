"""DuckDB reference SQL for the reports in ``words``."""

from tallymill.plans.shared_sql import (
    COUNTS_CTES,
    HAS_SPECIAL_EXPR,
    TEXT_COUNTS_CTES,
    TEXT_WORDS_CTE,
    tokenize_sql,
)

_TOKENS_CTES = f"""
tokens AS (
    SELECT doc_id, lang, source, generate_subscripts(words, 1) AS pos, unnest(words) AS word
    FROM (SELECT *, {tokenize_sql("text")} AS words FROM documents)),
vocabulary AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)"""

TOKENIZE_DOCUMENTS = f"WITH {_TOKENS_CTES} SELECT doc_id, pos, word, {HAS_SPECIAL_EXPR} AS has_special FROM tokens"

TOKENIZE_TEXT_FILES = f"WITH {TEXT_WORDS_CTE} SELECT * FROM text_words"

DOCUMENT_WORD_COUNTS = f"WITH {_TOKENS_CTES} SELECT * FROM vocabulary"

CLASSIFIED_WORD_COUNTS = f"""
WITH {_TOKENS_CTES}, classified AS (SELECT *, {HAS_SPECIAL_EXPR} AS has_special FROM vocabulary)
SELECT *, sum(cnt * has_special::INT) OVER ()::BIGINT AS with_special,
       sum(cnt * (NOT has_special)::INT) OVER ()::BIGINT AS without_special
FROM classified"""

CLASSIFIED_VOCABULARY = f"WITH {TEXT_COUNTS_CTES} SELECT word, {HAS_SPECIAL_EXPR} AS has_special FROM text_counts"

DOCUMENT_CLASS_TOTALS = f"""
WITH {_TOKENS_CTES}
SELECT count(*) FILTER ({HAS_SPECIAL_EXPR}) AS with_special, count(*) FILTER (NOT {HAS_SPECIAL_EXPR}) AS without_special
FROM tokens"""

WORDS_BY_FREQUENCY = (
    f"WITH {_TOKENS_CTES} SELECT cnt, word FROM vocabulary ORDER BY cnt, word"
)

MOST_FREQUENT_WORDS = f"""
WITH {_TOKENS_CTES}
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS pos, word, cnt FROM vocabulary QUALIFY pos <= 30"""

EARLIER_COUNTS_BY_LINE = f"WITH {COUNTS_CTES} SELECT cnt, word FROM counts"

EARLIER_WORD_TOTALS = f"WITH {COUNTS_CTES} SELECT word, sum(cnt)::BIGINT AS total FROM counts GROUP BY word"

TOKEN_CLASS_COUNTS_BY_SOURCE = f"""
WITH per_document AS (
    SELECT lang, source, len([word FOR word IN words IF {HAS_SPECIAL_EXPR}]) AS special, len(words) AS total
    FROM (SELECT *, {tokenize_sql("text")} AS words FROM documents))
SELECT ['source', 'lang', 'all'][1 + grouping(lang) + grouping(source)] AS scope, lang, source,
       count(*) AS n_docs, coalesce(sum(special), 0)::BIGINT AS with_special,
       coalesce(sum(total - special), 0)::BIGINT AS without_special
FROM per_document GROUP BY ROLLUP (lang, source)"""

TOP_WORDS_PER_LANGUAGE = f"""
WITH {_TOKENS_CTES}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, word) AS pos, word, cnt,
       cnt / sum(cnt) OVER (PARTITION BY lang) AS word_share
FROM (SELECT lang, word, count(*) AS cnt FROM tokens GROUP BY ALL) QUALIFY pos <= 30"""

WORD_FREQUENCY_SPECTRUM = f"""
WITH {TEXT_COUNTS_CTES}
SELECT cnt, n_words, (sum(n_words) OVER (ORDER BY cnt DESC))::BIGINT AS n_words_at_least,
       sum(cnt * n_words) OVER (ORDER BY cnt DESC) / sum(cnt * n_words) OVER () AS coverage
FROM (SELECT cnt, count(*) AS n_words FROM text_counts GROUP BY cnt)"""

INVERTED_WORD_INDEX = f"""
WITH {_TOKENS_CTES},
postings AS (
    SELECT word, doc_id, count(*) AS cnt, row_number() OVER (PARTITION BY word ORDER BY doc_id) AS place
    FROM tokens GROUP BY word, doc_id)
SELECT word, (place - 1) // 256 + 1 AS block_no,
       list(doc_id ORDER BY doc_id) AS doc_ids, list(cnt ORDER BY doc_id) AS counts
FROM postings GROUP BY ALL"""

WORD_PAIR_COUNTS = f"""
WITH pairs AS (
    SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT {tokenize_sql("line")} AS words FROM text_lines) WHERE len(words) > 1)
SELECT first_word, second_word, cnt,
       cnt * sum(cnt) OVER ()
           / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT *, count(*) AS cnt FROM pairs GROUP BY ALL) QUALIFY cnt >= 5"""

FILE_KEYWORDS_TFIDF = f"""
WITH {TEXT_WORDS_CTE},
scored AS (
    SELECT file_name, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_files,
           (SELECT count(DISTINCT file_name) FROM text_lines) AS n_all
    FROM text_words GROUP BY file_name, word)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS pos,
       word, cnt, n_files, score
FROM (SELECT *, cnt * ln(n_all / n_files) AS score FROM scored WHERE n_files < n_all) QUALIFY pos <= 10"""

WORD_SHARE_SHIFT = f"""
WITH {COUNTS_CTES}, {TEXT_COUNTS_CTES},
earlier AS (SELECT word, sum(cnt) AS cnt FROM counts WHERE cnt >= 0 GROUP BY word),
shares AS (
    SELECT word,
           coalesce(earlier.cnt::DOUBLE / nullif(sum(earlier.cnt) OVER (), 0)::DOUBLE, 0) AS old_share,
           coalesce(text_counts.cnt::DOUBLE / (sum(text_counts.cnt) OVER ())::DOUBLE, 0) AS new_share
    FROM earlier FULL JOIN text_counts USING (word))
SELECT if(new_share > old_share, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY direction ORDER BY abs(new_share - old_share) DESC, word) AS pos,
       word, old_share, new_share
FROM shares WHERE new_share <> old_share QUALIFY pos <= 30"""
