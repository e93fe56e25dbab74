WITH price_updates AS (
    SELECT r.seq, r.received_at, r.offer_code, r.price,
           lag(r.price, 1, o.price) OVER (PARTITION BY r.offer_code ORDER BY r.seq) AS old_price
    FROM requests r
    JOIN offers o ON o.code = r.offer_code
    WHERE r.kind = 'update_offer_price' AND r.price > 0
      AND (r.price = o.price OR greatest(r.price, o.price) < 99999999.995)
)
SELECT seq, offer_code, received_at AS modification_datetime,
       CAST(CAST(CAST(old_price AS VARCHAR) AS DECIMAL(18, 2)) AS DOUBLE) AS old_price,
       CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS DOUBLE) AS new_price
FROM price_updates u
WHERE u.price <> u.old_price
ORDER BY 3
