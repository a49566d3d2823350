"""Brute-force DuckDB SQL implementations of corpus queries, used as references in tests."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[^\x09-\x0D -/:-@\[-`{-~]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM split
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), contained AS (
    SELECT id AS doc_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
