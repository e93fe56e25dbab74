SELECT bill_year AS year, bill_month AS month, count(*) AS bills,
       CAST(sum(CAST(amount AS DECIMAL(30, 8))) AS DOUBLE) AS total
FROM bills
GROUP BY ALL
ORDER BY 1, 2
