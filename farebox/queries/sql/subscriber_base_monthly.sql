WITH months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m - INTERVAL 1 MONTH AS DATE) AS previous
    FROM generate_series(DATE '2023-03-01', DATE '2024-03-01', INTERVAL 1 MONTH) series (m)
),
terms AS (
    SELECT s.offer_code, s.traveler_id, s.date_subscribed AS first_day,
           CAST(s.date_subscribed + to_months(o.duration_months) AS DATE) AS last_day
    FROM subscriptions s
    JOIN offers o ON o.code = s.offer_code
    WHERE s.status = 'Registered'
),
held AS (
    SELECT offer_code, traveler_id, month,
           bool_or(month BETWEEN first_day AND last_day) AS holds,
           bool_or(previous BETWEEN first_day AND last_day) AS did_hold
    FROM terms, months
    GROUP BY ALL
)
SELECT o.code AS offer_code, m.month, count(*) FILTER (holds) AS holders,
       count(*) FILTER (holds AND NOT did_hold) AS gained,
       count(*) FILTER (did_hold AND NOT holds) AS lost
FROM (offers o JOIN months m ON true)
LEFT JOIN held h ON h.offer_code = o.code AND h.month = m.month
GROUP BY ALL
