WITH RECURSIVE plausible AS (
    SELECT DISTINCT id, traveler_id, start_time, end_time
    FROM journeys
    WHERE end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR
),
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY traveler_id ORDER BY id) AS turn
    FROM plausible j
    WHERE EXISTS (
        FROM plausible other
        WHERE other.traveler_id = j.traveler_id AND other.id <> j.id
          AND other.start_time <= j.end_time AND other.end_time >= j.start_time
    )
),
turns (traveler_id, turn, clash, admitted) AS (
    SELECT traveler_id, turn, false, [[start_time, end_time]] FROM queue WHERE turn = 1
    UNION ALL
    SELECT traveler_id, turn, clash, if(clash, admitted, list_append(admitted, [start_time, end_time]))
    FROM (
        SELECT q.*, t.admitted,
               len([x FOR x IN t.admitted IF x[1] <= q.end_time AND x[2] >= q.start_time]) > 0 AS clash
        FROM turns t
        JOIN queue q ON q.traveler_id = t.traveler_id AND q.turn = t.turn + 1
    )
)
SELECT id AS journey_id, traveler_id, start_time, end_time
FROM queue
JOIN turns USING (traveler_id, turn)
WHERE clash
