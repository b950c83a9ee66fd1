"""Brute-force DuckDB reference SQL for the corpus queries, or for the parts of them that need no model."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAREST_EMBEDDINGS = """
WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(1024 * unnest(embedding)::DOUBLE) AS weight
    FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, sum(asked.weight * other.weight)::BIGINT AS score
    FROM cells asked JOIN cells other USING (place)
    WHERE asked.vec_id % 100 = 0 AND asked.vec_id <> other.vec_id GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""

MOST_COMMON_LICENSE_NAMES = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
names(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])),
places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda n: words[n + 1:n + len(phrase)] = phrase)) AS start
    FROM split, names)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
tokens AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle FROM tokens
    WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sets AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
members AS (FROM shingles JOIN sets USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, size AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2"""

GENERAL_SECRET_COUNTS = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(
           content, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
       ), lambda found: length(found) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(content, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
       len(list_filter(regexp_extract_all(content, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)"""

# DuckDB has no CRC-32, so fold assignments are supplied in a ``folds`` table (doc_id, held_out).
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_TOKENS}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (n_distinct + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

BENCHMARK_OVERLAP = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, unnest(list_transform(range(len(words) - size + 1), lambda n: words[n + 1:n + size])) AS passage
    FROM items),
passages AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1), lambda n: words[n + 1:n + size])) AS passage
    FROM split, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(passage))) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""
