SELECT l.line_code, l.stop_position, s.name AS station
FROM line_stops l
JOIN stations s ON s.id = l.station_id
ORDER BY 1, 2 NULLS LAST
