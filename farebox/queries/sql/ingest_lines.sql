WITH asked AS (
    SELECT seq, left(line_code, greatest(3, length(rtrim(line_code, ' ')))) AS wanted,
           wanted IN (SELECT line_code FROM line_stops) AS is_stored,
           NOT EXISTS (FROM transport_types WHERE code = r.type_code) AS no_mode,
           coalesce(length(rtrim(r.line_code, ' ')) > 3, true) AS misfit
    FROM requests r
    WHERE kind = 'add_line'
),
decided AS (
    SELECT *,
           min(seq) FILTER ((no_mode OR misfit) IS NOT TRUE)
               OVER (PARTITION BY wanted) < seq OR is_stored AS taken,
           CASE WHEN no_mode THEN ['rejected', 'unknown mode']
                WHEN misfit THEN ['error', 'a required value is missing or too wide']
                WHEN taken THEN ['rejected', 'code is taken']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'ok', wanted, NULL) AS line_code
FROM decided
