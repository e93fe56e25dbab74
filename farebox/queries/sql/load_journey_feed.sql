SELECT id AS journey_id, CAST(date_trunc('month', start_time) AS DATE) AS start_month,
       CASE WHEN end_time IS NULL OR end_station IS NULL THEN 'no_exit'
            WHEN end_time <= start_time THEN 'not_after_start'
            WHEN end_time > start_time + INTERVAL 24 HOUR THEN 'over_24h'
            WHEN traveler_id NOT IN (SELECT id FROM travelers) THEN 'unknown_traveler'
            WHEN start_station NOT IN (SELECT id FROM stations)
                OR end_station NOT IN (SELECT id FROM stations) THEN 'unknown_station'
            ELSE 'stored' END AS verdict,
       copies
FROM (SELECT *, count(*) AS copies FROM journeys GROUP BY ALL)
