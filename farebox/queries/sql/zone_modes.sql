SELECT DISTINCT s.zone_id, m.name AS type
FROM stations s
JOIN transport_types m ON m.code = s.type_code
ORDER BY 1, 2
