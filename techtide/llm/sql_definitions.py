"""Reference DuckDB SQL defining exact corpus query results, written for clarity over speed."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        list_inner_product(query.components, other.components)::BIGINT AS score
    FROM vectors AS query
    JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS phrase
    FROM words
), judged AS (
    SELECT doc_id, word, place, place + 20 <= total
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, word, place,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
