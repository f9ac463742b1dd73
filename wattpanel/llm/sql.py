"""DuckDB reference queries for testing the report columns that can be expressed in plain SQL."""

_LOWER = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER.format('text')}, '[^\x20\x09-\x0D]+')"

# Requires a `training` table containing the IDs of the training documents.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, '')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

SECRET_COUNTS = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               t, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 2
           ),
           lambda v: length(v) >= 12
       )) AS n_assign,
       len(regexp_extract_all(t, 'AKIA[A-Z0-9]{14,}')) AS n_access,
       len(regexp_extract_all(t, '[0-9a-f]{16,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)
"""

URL_RULE_MATCHES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
),
parts AS (
    SELECT page_id, {_LOWER.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i : i + 2], ' ') AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents),
         unnest(range(1, greatest(len(words) - 1, 2))) AS starts(i)
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reach
GROUP BY doc_id
"""
