WITH spelled AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS bytes FROM documents
), placed AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM spelled
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS string
    FROM placed
), judged AS (
    SELECT doc_id, byte, place, len(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeated
    FROM strings
), covered AS (
    SELECT *, bool_or(repeated) OVER (in_text ROWS 49 PRECEDING) AS removed,
        coalesce(bool_or(repeated) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS after_removed
    FROM judged
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT after_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
