WITH asked AS (
    SELECT seq, station_id AS wanted,
           wanted IN (SELECT id FROM stations) AS is_stored,
           NOT EXISTS (FROM fare_zones WHERE id = r.zone_id) AS no_zone,
           NOT EXISTS (FROM transport_types WHERE code = r.type_code) AS no_mode,
           station_id IS NULL
               OR coalesce(length(rtrim(r.name, ' ')) > 64, true)
               OR coalesce(length(rtrim(r.town, ' ')) > 32, true) AS misfit
    FROM requests r
    WHERE kind = 'add_station'
),
decided AS (
    SELECT *,
           min(seq) FILTER ((no_zone OR no_mode OR misfit) IS NOT TRUE)
               OVER (PARTITION BY wanted) < seq OR is_stored AS taken,
           CASE WHEN no_zone THEN ['rejected', 'unknown zone']
                WHEN no_mode THEN ['rejected', 'unknown mode']
                WHEN misfit THEN ['error', 'a required value is missing or too wide']
                WHEN taken THEN ['rejected', 'id is taken']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason, wanted AS station_id
FROM decided
