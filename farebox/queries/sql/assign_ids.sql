SELECT id AS journey_id, row_number() OVER (ORDER BY start_time, id) AS number
FROM (SELECT DISTINCT * FROM journeys)
