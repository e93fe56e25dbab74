WITH logs AS (
    SELECT conv_id, list([coalesce(role, 'unknown'), coalesce(text, '')] ORDER BY turn) AS turns
    FROM conversations GROUP BY conv_id
), prefixes AS (
    SELECT unnest([turns[1:i] FOR i IN range(1, len(turns))]) AS turns FROM logs
)
SELECT min(conv_id) AS conv_id, len(turns) AS n_turns, count(*) AS n_copies
FROM logs ANTI JOIN prefixes USING (turns)
GROUP BY turns
