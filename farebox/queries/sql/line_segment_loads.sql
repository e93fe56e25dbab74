WITH stops AS (
    SELECT line_code, station_id, stop_position,
           row_number() OVER w AS stop, lead(stop_position) OVER w AS to_position
    FROM line_stops
    WHERE station_id IS NOT NULL AND stop_position IS NOT NULL
    WINDOW w AS (PARTITION BY line_code ORDER BY stop_position)
),
rides AS (
    SELECT a.line_code, a.stop AS boards, b.stop AS leaves
    FROM (SELECT DISTINCT * FROM journeys) j
    JOIN stops a ON a.station_id = j.start_station
    JOIN stops b ON b.station_id = j.end_station AND b.line_code = a.line_code
    WHERE j.start_station <> j.end_station
    QUALIFY row_number() OVER (
        PARTITION BY j.id ORDER BY abs(b.stop - a.stop), a.line_code, a.stop, b.stop
    ) = 1
)
SELECT s.line_code, s.stop_position AS from_position, s.to_position,
       count(*) FILTER (r.boards <= s.stop AND s.stop < r.leaves) AS forward,
       count(*) FILTER (r.leaves <= s.stop AND s.stop < r.boards) AS backward
FROM stops s
LEFT JOIN rides r ON r.line_code = s.line_code
WHERE s.to_position IS NOT NULL
GROUP BY ALL
