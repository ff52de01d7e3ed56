"""DuckDB reference queries for the reports that can be expressed exactly in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS run
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (run, size)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
USING (doc_id)
"""

SIMILAR_EMBEDDING_GROUPS = """
WITH RECURSIVE directed AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
        AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), links AS MATERIALIZED (
    SELECT a.vec_id AS source, b.vec_id AS target FROM directed a JOIN directed b USING (label)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT vec_id, target FROM reached JOIN links ON other = source
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
    min(other) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""
