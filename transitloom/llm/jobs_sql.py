"""DuckDB reference queries for testing the corpus jobs. Not intended for large tables."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_REACHABILITY_CTE = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS.format(_LOWER_TEXT)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS size
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other_id, shared.size = greatest(one.size, other.size) AS is_copy
    FROM shared JOIN sizes one ON one.doc_id = shared.doc_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared.size >= {{percent}} * (one.size + other.size - shared.size)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
"""

NEAR_DUPLICATE_GROUPS = f"""
{_REACHABILITY_CTE.format(percent=75)}
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""

JACCARD_GROUPS = f"""
{_REACHABILITY_CTE.format(percent=80)},
copies AS (SELECT doc_id, min(other_id) AS copy_id FROM links WHERE is_copy GROUP BY doc_id)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id, least(doc_id, copy_id) AS class_id
FROM sizes JOIN reached USING (doc_id) LEFT JOIN copies USING (doc_id)
GROUP BY doc_id, size, copy_id
"""

TEXT_COUNTS = rf"""
WITH words AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS phrase
    FROM words
),
repeated AS (SELECT doc_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS size
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM words
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(size, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

CAPTURE_HISTORIES = r"""
WITH parts AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           lower(split_part(coalesce(nullif(replace(url, ' ', '%20'), ''), 'about:blank'), '#', 1)) AS plain,
           regexp_replace(regexp_extract(plain, '^[a-z]+://([^/?]*)', 1), '^(.*@)?(www\.)?', '') AS authority,
           regexp_extract(plain, '://[^/?]*/?([^?]*)', 1) AS path, regexp_extract(plain, '\?(.*)', 1) AS parameters
    FROM pages
),
captures AS (
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END
               AS refers_to,
           CASE WHEN authority = '' THEN plain ELSE
               array_to_string(list_reverse(string_split(split_part(authority, ':', 1), '.')), ',')
               || regexp_replace(regexp_extract(authority, ':.*'), '^:(80|443)$', '') || ')/' || path
               || if(parameters = '', '', '?' || array_to_string(list_sort(string_split(parameters, '&')), '&'))
           END AS url_key
    FROM parts
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       url_key, row_number() OVER (ORDER BY url_key, page_id) - 1 AS index_position,
       row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_number,
       count(*) OVER (PARTITION BY url_key) AS n_captures
FROM captures
"""
