WITH flagged AS (
    SELECT *,
           start_station = lag(end_station) OVER w
               AND start_time > lag(end_time) OVER w
               AND start_time <= lag(end_time) OVER w + INTERVAL 30 MINUTE AS continues
    FROM (SELECT DISTINCT * FROM journeys)
    WHERE end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR
      AND end_station IS NOT NULL
    WINDOW w AS (PARTITION BY traveler_id ORDER BY start_time, id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY traveler_id ORDER BY start_time, id) AS trip
    FROM flagged
)
SELECT first(id ORDER BY start_time) AS trip_id, traveler_id,
       min(start_time) AS start_time, last(end_time ORDER BY start_time) AS end_time,
       first(start_station ORDER BY start_time) AS start_station,
       last(end_station ORDER BY start_time) AS end_station, count(*) AS legs
FROM numbered
GROUP BY traveler_id, trip
