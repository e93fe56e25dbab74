WITH asked AS (
    SELECT seq, left(offer_code, greatest(5, length(rtrim(offer_code, ' ')))) AS wanted,
           wanted IN (SELECT code FROM offers) AS is_stored,
           duration_months <= 0 AS no_term,
           NOT EXISTS (FROM fare_zones WHERE id = r.zone_from)
               OR NOT EXISTS (FROM fare_zones WHERE id = r.zone_to) AS no_zone,
           price <= 0 AS free,
           zone_to < zone_from AS reversed,
           price IS NULL
               OR duration_months IS NULL
               OR coalesce(length(rtrim(r.offer_code, ' ')) > 5, true)
               OR coalesce(length(rtrim(r.name, ' ')) > 32, true) AS misfit
    FROM requests r
    WHERE kind = 'add_offer'
),
decided AS (
    SELECT *,
           min(seq) FILTER ((no_term OR no_zone OR misfit OR free OR reversed) IS NOT TRUE)
               OVER (PARTITION BY wanted) < seq OR is_stored AS taken,
           CASE WHEN no_term THEN ['rejected', 'term is not positive']
                WHEN no_zone THEN ['rejected', 'unknown zone']
                WHEN misfit THEN ['error', 'a required value is missing or too wide']
                WHEN free THEN ['error', 'price is not positive']
                WHEN reversed THEN ['error', 'zones are reversed']
                WHEN taken THEN ['error', 'code is taken']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason
FROM decided
