WITH RECURSIVE stops AS (FROM line_stops WHERE station_id IN (SELECT id FROM stations)),
links AS (
    SELECT a.station_id AS here, b.station_id AS there FROM stops a JOIN stops b USING (line_code)
    UNION
    SELECT a.id, b.id FROM stations a JOIN stations b USING (name, town)
),
reach (station_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING min(there) = here
    UNION
    SELECT l.there, r.origin FROM reach r JOIN links l ON l.here = r.station_id
),
parts AS (SELECT station_id, min(origin) AS component FROM reach GROUP BY ALL)
SELECT p.station_id, p.component, count(*) OVER (PARTITION BY p.component) AS component_size, (
    SELECT count(DISTINCT j.id)
    FROM journeys j
    JOIN parts q ON q.station_id = j.end_station
    WHERE j.start_station = p.station_id AND q.component <> p.component
) AS unserved_journeys
FROM parts p
