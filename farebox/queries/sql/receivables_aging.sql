WITH debts AS (
    SELECT traveler_id, CAST(amount AS DECIMAL(30, 8)) AS amount,
           12 * (2024 - CAST(bill_year AS BIGINT)) + 3 - bill_month AS age
    FROM bills
    WHERE NOT is_paid AND amount > 0 AND bill_month BETWEEN 1 AND 12
)
SELECT d.traveler_id, t.email, count(*) AS open_bills,
       CAST(sum(amount) AS DOUBLE) AS owed,
       CAST(sum(if(age <= 3, amount, 0)) AS DOUBLE) AS owed_recent,
       CAST(sum(if(age BETWEEN 4 AND 6, amount, 0)) AS DOUBLE) AS owed_late,
       CAST(sum(if(age >= 7, amount, 0)) AS DOUBLE) AS owed_old,
       max(age) AS oldest_months
FROM debts d
JOIN travelers t ON t.id = d.traveler_id
GROUP BY ALL
