"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REMOVE_BOILERPLATE_SQL = """
WITH split AS (SELECT doc_id, source, coalesce(text, '') AS text, string_split(coalesce(text, ''), chr(10)) AS parts
               FROM documents),
lines AS (SELECT doc_id, source, text = '' AS empty, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
shared AS (SELECT content, true AS removed FROM trimmed WHERE content <> ''
           GROUP BY content HAVING count(DISTINCT source) >= 5)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text,
       count(*) FILTER (NOT empty) AS n_lines, count(removed) AS n_removed
FROM trimmed LEFT JOIN shared USING (content) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
