"""Brute-force DuckDB SQL reference implementations for validating some of ``queries`` on a sample."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors v ON v.vec_id <> q.vec_id AND len(v.vector) = len(q.vector)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_BYTES_SQL = """
WITH spelled AS (
    SELECT doc_id, generate_subscripts(bytes, 1) AS place, unnest(bytes) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents)
), places AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS string
    FROM spelled
), repeats AS (
    SELECT doc_id, place, byte, len(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS is_repeat
    FROM places
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM repeats
), runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_run
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (starts_run) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

BOILERPLATE_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < owner) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (owner IS NULL OR doc_id = owner), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

# Reads the vectors from a table named ``labelled``.
TRAINING_TRIPLES_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM labelled
    WHERE vec_id IS NOT NULL AND label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS is_like,
        list_dot_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id % 100 = 0 AND len(v.vector) = len(a.vector)
), positives AS (
    SELECT * FROM scored WHERE is_like AND vec_id <> anchor_id
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_like AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""
