SELECT s.name AS station, m.capacity
FROM stations s
JOIN transport_types m ON m.code = s.type_code
WHERE s.name[1] IN ('A', 'a')
ORDER BY 1, 2
