SELECT s.name AS station, z.name AS zone
FROM fare_zones z
JOIN stations s ON s.zone_id = z.id
ORDER BY z.id, station
