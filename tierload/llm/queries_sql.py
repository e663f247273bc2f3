"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""

_JACCARD_CLUSTERS_TEMPLATE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= {percent} * (a.n + b.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

JACCARD_CLUSTERS = _JACCARD_CLUSTERS_TEMPLATE.format(percent=80)

NEAR_DUPLICATE_CLUSTERS = f"""
SELECT *, doc_id = component_id AS kept FROM ({_JACCARD_CLUSTERS_TEMPLATE.format(percent=85)})
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id < last_id AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
FROM marked
"""

NEAREST_VECTORS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.weight * v.weight)::BIGINT AS score
    FROM components q JOIN components v ON q.place = v.place AND q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0 GROUP BY 1, 2
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""
