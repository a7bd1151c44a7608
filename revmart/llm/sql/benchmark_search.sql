-- The 50 best documents for each benchmark item, by BM25 in whole numbers, from scoring every pair.
WITH texts (is_item, id, text) AS (
    SELECT DISTINCT true, item_id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT
        id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS length,
        count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // n_terms)))
    ) AS BIGINT) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM occurrences WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
