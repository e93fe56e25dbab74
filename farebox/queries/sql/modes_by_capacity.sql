SELECT name FROM transport_types WHERE capacity BETWEEN 50 AND 300 ORDER BY name
