WITH RECURSIVE asked AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS turn,
           left(type_code, 3) AS code, left(r.name, 32) AS title,
           capacity <= 0 OR avg_interval <= 0 AS not_positive,
           capacity IS NULL OR avg_interval IS NULL
               OR coalesce(length(rtrim(r.type_code, ' ')) > 3, true)
               OR coalesce(length(rtrim(r.name, ' ')) > 32, true) AS misfit
    FROM requests r
    WHERE kind = 'add_transport_type'
),
turns (turn, seq, verdict, codes, titles) AS (
    SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), ['', ''], list(code), list(name)
    FROM transport_types
    UNION ALL
    SELECT a.turn, a.seq,
           CASE WHEN a.not_positive THEN ['rejected', 'capacity or interval is not positive']
                WHEN a.misfit THEN ['error', 'a required value is missing or too wide']
                WHEN list_contains(t.codes, a.code) OR list_contains(t.titles, a.title)
                    THEN ['rejected', 'code or name is taken']
                ELSE ['ok', 'applied'] END AS ruling,
           if(ruling[1] = 'ok', list_append(t.codes, a.code), t.codes),
           if(ruling[1] = 'ok', list_append(t.titles, a.title), t.titles)
    FROM turns t
    JOIN asked a ON a.turn = t.turn + 1
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason FROM turns WHERE turn > 0
