SELECT m.name AS type, l.line_code AS line, greatest((count(*) - 1) * m.avg_interval, 0) AS minutes
FROM line_stops l
JOIN transport_types m ON m.code = l.type_code
WHERE l.station_id IS NOT NULL
GROUP BY l.line_code, m.code, m.name, m.avg_interval
ORDER BY 1, 2
