WITH asked AS (
    SELECT seq, left(service_name, greatest(32, length(rtrim(service_name, ' ')))) AS wanted,
           wanted IN (SELECT name FROM services) AS is_stored,
           discount NOT BETWEEN 0 AND 100 AS bad_discount,
           discount IS NULL
               OR coalesce(length(rtrim(r.service_name, ' ')) > 32, true) AS misfit
    FROM requests r
    WHERE kind = 'add_service'
),
decided AS (
    SELECT *,
           min(seq) FILTER ((bad_discount OR misfit) IS NOT TRUE)
               OVER (PARTITION BY wanted) < seq OR is_stored AS taken,
           CASE WHEN bad_discount THEN ['rejected', 'discount is outside 0 to 100']
                WHEN taken THEN ['rejected', 'name is taken']
                WHEN misfit THEN ['error', 'a required value is missing or too wide']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'ok', (SELECT coalesce(max(id), 0) FROM services)
           + count(*) FILTER (outcome = 'ok') OVER (ORDER BY seq), NULL) AS service_id
FROM decided
