WITH zone_fares AS (
    SELECT low.id AS low_zone, high.id AS high_zone, sum(CAST(z.price AS DECIMAL(30, 12))) AS fare
    FROM fare_zones low
    JOIN fare_zones high ON low.id <= high.id
    JOIN fare_zones z ON z.id BETWEEN low.id AND high.id
    GROUP BY low.id, high.id
    HAVING count(*) = high.id - low.id + 1
)
SELECT j.start_station, j.end_station, count(*) AS journeys,
       count(DISTINCT j.traveler_id) AS travelers,
       sum(epoch_us(j.end_time) - epoch_us(j.start_time)) / 1e6 / (60 * count(*)) AS avg_minutes,
       CAST(f.fare AS DOUBLE) * count(*) AS fare_revenue
FROM (SELECT DISTINCT * FROM journeys) j
JOIN stations a ON a.id = j.start_station
JOIN stations b ON b.id = j.end_station
LEFT JOIN zone_fares f
    ON f.low_zone = least(a.zone_id, b.zone_id) AND f.high_zone = greatest(a.zone_id, b.zone_id)
WHERE end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR
GROUP BY j.start_station, j.end_station, f.fare
