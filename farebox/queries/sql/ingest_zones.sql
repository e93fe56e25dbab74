WITH asked AS (
    SELECT seq, left(name, greatest(32, length(rtrim(name, ' ')))) AS wanted,
           wanted IN (SELECT name FROM fare_zones) AS is_stored,
           price <= 0.001 AS too_cheap,
           price IS NULL
               OR coalesce(length(rtrim(r.name, ' ')) > 32, true) AS misfit
    FROM requests r
    WHERE kind = 'add_zone'
),
decided AS (
    SELECT *,
           min(seq) FILTER ((too_cheap OR misfit) IS NOT TRUE)
               OVER (PARTITION BY wanted) < seq OR is_stored AS taken,
           CASE WHEN too_cheap THEN ['rejected', 'price is too low']
                WHEN misfit THEN ['error', 'a required value is missing or too wide']
                WHEN taken THEN ['rejected', 'name is taken']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'ok', (SELECT coalesce(max(id), 0) FROM fare_zones)
           + count(*) FILTER (too_cheap IS NOT TRUE) OVER (ORDER BY seq), NULL) AS zone_id
FROM decided
