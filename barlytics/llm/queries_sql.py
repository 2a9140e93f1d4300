"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 10
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS line, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), uses AS (
    SELECT line, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT line) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, n AS in_language, coalesce(used, 0) AS used
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, used,
           1 + 1000000000::HUGEINT * (used + 2) // sum(used + 2) OVER own AS p,
           1 + 1000000000::HUGEINT * (in_language + 2) // sum(in_language + 2) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), apart AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN apart USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares
    WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER
           AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""
