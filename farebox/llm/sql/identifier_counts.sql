WITH kinds(rank, kind, pattern) AS (
    VALUES (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
        (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
        (3, 'card', '[0-9]([\x20-]?[0-9])+'),
        (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
), searched AS (
    SELECT doc_id, rank, kind, regexp_extract_all(text, pattern) AS matches,
        regexp_split_to_array(text, pattern) AS gaps
    FROM documents, kinds
), found AS (
    SELECT doc_id, rank, kind, unnest(range(len(matches))) AS place, unnest(matches) AS value,
        unnest(gaps) AS gap
    FROM searched
), placed AS (
    SELECT *, regexp_replace(value, '[^0-9]', '', 'g') AS digits,
        sum(length(gap || value)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM found WHERE value IS NOT NULL
), valid AS (
    SELECT doc_id, rank, kind, stop - length(value) AS start, stop FROM placed
    WHERE CASE kind
        WHEN 'ip' THEN list_max([try_cast(part AS DOUBLE) FOR part IN split(value, '.')]) <= 255
        WHEN 'card' THEN length(digits) BETWEEN 12 AND 19 AND list_sum([
            doubled % 10 + doubled // 10 FOR doubled IN
            [digits[-i]::INT * (2 - i % 2) FOR i IN range(1, length(digits) + 1)]
        ]) % 10 = 0
        WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
        ELSE true END
)
SELECT doc_id,
    count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), ''))
        AS base_sha256
FROM documents LEFT JOIN valid USING (doc_id)
GROUP BY doc_id
