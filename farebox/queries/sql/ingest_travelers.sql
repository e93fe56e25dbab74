WITH asked AS (
    SELECT seq, left(email, greatest(128, length(rtrim(email, ' ')))) AS wanted,
           wanted IN (SELECT email FROM travelers) AS is_stored,
           address IS NULL
               OR coalesce(length(rtrim(r.firstname, ' ')) > 32, true)
               OR coalesce(length(rtrim(r.lastname, ' ')) > 32, true)
               OR coalesce(length(rtrim(r.email, ' ')) > 128, true)
               OR coalesce(length(rtrim(r.phone, ' ')) > 10, true)
               OR coalesce(length(rtrim(r.town, ' ')) > 32, true)
               OR coalesce(length(rtrim(r.zipcode, ' ')) > 5, true) AS misfit
    FROM requests r
    WHERE kind = 'add_person'
),
decided AS (
    SELECT *,
           min(seq) FILTER ((misfit) IS NOT TRUE)
               OVER (PARTITION BY wanted) < seq OR is_stored AS taken,
           CASE WHEN taken THEN ['rejected', 'email is taken']
                WHEN misfit THEN ['error', 'a required value is missing or too wide']
                ELSE ['ok', 'applied'] END AS verdict
    FROM asked
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason,
       if(outcome = 'ok', (SELECT coalesce(max(id), 0) FROM travelers)
           + count(*) FILTER (outcome = 'ok') OVER (ORDER BY seq), NULL) AS traveler_id
FROM decided
