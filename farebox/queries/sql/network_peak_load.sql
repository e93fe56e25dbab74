WITH rides AS (
    SELECT m.code AS type_code, m.capacity, j.start_time, j.end_time
    FROM (SELECT DISTINCT * FROM journeys) j
    JOIN stations s ON s.id = j.start_station
    JOIN transport_types m ON m.code = s.type_code
    WHERE end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR
),
loads AS (
    SELECT *, CAST(sum(step) OVER (PARTITION BY type_code ORDER BY moment) AS BIGINT) AS riders
    FROM (
        SELECT type_code, capacity, start_time AS moment, 1 AS step FROM rides
        UNION ALL
        SELECT type_code, capacity, end_time, -1 FROM rides
    )
)
SELECT type_code, CAST(moment AS DATE) AS day, riders AS peak_riders, moment AS peak_time,
       CAST(if(capacity > 0, ceil(riders / capacity), NULL) AS BIGINT) AS vehicles
FROM loads
WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY type_code, day ORDER BY riders DESC, moment) = 1
