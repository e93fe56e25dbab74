WITH updates AS (
    SELECT r.seq, v.name, r.discount,
           lag(r.discount, 1, v.discount) OVER (PARTITION BY v.name ORDER BY r.seq) AS old_discount
    FROM requests r
    JOIN services v ON v.name = r.service_name
    WHERE r.kind = 'update_service' AND r.discount BETWEEN 0 AND 100
),
decided AS (
    SELECT r.seq, u.old_discount,
           coalesce((SELECT arg_max(discount, seq) FROM updates WHERE name = v.name), v.discount)
               AS final_discount,
           CASE WHEN r.discount NOT BETWEEN 0 AND 100 THEN ['rejected', 'discount is outside 0 to 100']
                WHEN v.id IS NULL THEN ['rejected', 'unknown service']
                WHEN r.discount IS NULL THEN ['error', 'discount is missing']
                ELSE ['ok', 'applied'] END AS verdict
    FROM requests r
    LEFT JOIN services v ON v.name = r.service_name
    LEFT JOIN updates u ON u.seq = r.seq
    WHERE r.kind = 'update_service'
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason, old_discount, final_discount FROM decided
