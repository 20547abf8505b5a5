"""DuckDB SQL reference implementations of some of the queries in :mod:`quadrille.llm.queries`."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best AS (PARTITION BY content ORDER BY length DESC, doc_id NULLS LAST)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

SIMILAR_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT src, dst
    FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""
