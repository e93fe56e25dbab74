WITH visits AS (
    SELECT s.type_code, s.name, count(j.id) AS arrivals,
           count(DISTINCT CAST(j.start_time AS DATE)) AS active_days
    FROM stations s
    LEFT JOIN (SELECT DISTINCT * FROM journeys) j ON j.end_station = s.id
    GROUP BY s.id, s.type_code, s.name
)
SELECT type_code AS type, name AS station,
       CAST(100 * sum(arrivals) // nullif(active_days, 0) AS DOUBLE) / 100 AS entries
FROM visits
GROUP BY type_code, name, active_days
ORDER BY 1, 2
