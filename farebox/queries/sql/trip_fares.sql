WITH zone_fares AS (
    SELECT low.id AS low_zone, high.id AS high_zone, sum(CAST(z.price AS DECIMAL(30, 12))) AS fare
    FROM fare_zones low
    JOIN fare_zones high ON low.id <= high.id
    JOIN fare_zones z ON z.id BETWEEN low.id AND high.id
    GROUP BY low.id, high.id
    HAVING count(*) = high.id - low.id + 1
)
SELECT j.id AS journey_id,
       CASE WHEN a.id IS NULL OR b.id IS NULL THEN 0 ELSE CAST(f.fare AS DOUBLE) END AS fare
FROM (SELECT DISTINCT * FROM journeys) j
LEFT JOIN stations a ON a.id = j.start_station
LEFT JOIN stations b ON b.id = j.end_station
LEFT JOIN zone_fares f
    ON f.low_zone = least(a.zone_id, b.zone_id) AND f.high_zone = greatest(a.zone_id, b.zone_id)
