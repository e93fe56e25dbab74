WITH departures AS (
    SELECT start_station AS station_id, start_time,
           if(isodow(start_time) > 5, 'weekend', 'weekday') AS day_type
    FROM (SELECT DISTINCT * FROM journeys)
    WHERE start_station IN (SELECT id FROM stations)
),
totals AS (
    SELECT station_id, day_type, count(*) AS departures,
           count(DISTINCT CAST(start_time AS DATE)) AS active_days
    FROM departures
    GROUP BY ALL
),
hours AS (
    SELECT station_id, day_type, CAST(hour(start_time) AS INTEGER) AS peak_hour, count(*) AS n
    FROM departures
    GROUP BY ALL
)
SELECT station_id, day_type, departures, peak_hour, n AS peak_departures, active_days
FROM totals
JOIN hours USING (station_id, day_type)
QUALIFY row_number() OVER (PARTITION BY station_id, day_type ORDER BY n DESC, peak_hour) = 1
