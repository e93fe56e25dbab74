WITH RECURSIVE asked AS (
    SELECT r.seq, r.line_code, r.station_id, r.stop_position,
           CASE WHEN s.id IS NULL THEN ['rejected', 'unknown station']
                WHEN NOT EXISTS (
                    FROM line_stops l WHERE l.line_code = r.line_code AND l.type_code = s.type_code
                ) THEN ['rejected', 'no such line in the mode of the station']
                WHEN r.stop_position IS NULL THEN ['error', 'a required value is missing or too wide']
           END AS verdict
    FROM requests r
    LEFT JOIN stations s ON s.id = r.station_id
    WHERE r.kind = 'add_station_to_line'
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY line_code ORDER BY seq) AS turn
    FROM asked
    WHERE verdict IS NULL
),
turns (line_code, turn, seq, taken, stops, places) AS (
    SELECT line_code, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), false,
           list(station_id), list(stop_position)
    FROM line_stops
    GROUP BY line_code
    UNION ALL
    SELECT q.line_code, q.turn, q.seq,
           list_contains(t.stops, q.station_id) OR list_contains(t.places, q.stop_position) AS clash,
           if(clash, t.stops, list_append(t.stops, q.station_id)),
           if(clash, t.places, list_append(t.places, q.stop_position))
    FROM turns t
    JOIN queue q ON q.line_code = t.line_code AND q.turn = t.turn + 1
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason FROM asked WHERE verdict IS NOT NULL
UNION ALL
SELECT seq, if(taken, 'rejected', 'ok'),
       if(taken, 'station or position is already on the line', 'applied')
FROM turns
WHERE turn > 0
