WITH rides AS (SELECT DISTINCT * FROM journeys WHERE end_time > start_time)
SELECT a.id AS journey_id, a.traveler_id, count(*) AS overlap_count
FROM rides a
JOIN rides b
    ON b.traveler_id = a.traveler_id AND b.id <> a.id
    AND b.start_time <= a.end_time AND b.end_time >= a.start_time
GROUP BY ALL
