"""Reference SQL for the corpus queries whose results can be expressed in SQL.

The statements use the DuckDB dialect and favour clarity over scalability. They assume unique, non-null ids.
"""

# Covers every column of `log_bilinear_scores` except the model score.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' ')) AS word
    FROM (
        SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
), counts AS (
    SELECT word, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY word
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (word)
GROUP BY doc_id, held_out
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT neighbour, root FROM reached JOIN links USING (vec_id) WHERE root < neighbour
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
"""

ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string(list_transform(range(32), lambda place: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + (('0x' || substr(hex, 1 + 5 * (place // 4), 5))::BIGINT >> (15 - 5 * (place % 4))) % 32,
           1
       )), '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM usable AS query JOIN usable AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
