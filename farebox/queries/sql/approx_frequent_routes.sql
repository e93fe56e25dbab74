SELECT start_station, end_station, count(*) AS journeys
FROM (SELECT DISTINCT * FROM journeys)
WHERE end_station IS NOT NULL
GROUP BY start_station, end_station
QUALIFY count(*) * 5000 >= sum(count(*)) OVER ()
