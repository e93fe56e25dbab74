WITH places AS (
    SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place
    FROM documents
), strings AS (
    SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 199] AS ahead FROM places
), marked AS (
    SELECT doc_id, place, byte,
        octet_length(ahead) = 200 AND count(*) OVER (PARTITION BY ahead) > 1 AS repeated
    FROM strings
), covered AS (
    SELECT *,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM marked
), runs AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS after_removed
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT after_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
