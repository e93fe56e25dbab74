SELECT m.name AS type, count(*) AS stations
FROM stations s
JOIN transport_types m ON m.code = s.type_code
GROUP BY m.name
ORDER BY 2 DESC, 1
