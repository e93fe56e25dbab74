WITH price_updates AS (
    SELECT r.seq, r.received_at, r.offer_code, r.price,
           lag(r.price, 1, o.price) OVER (PARTITION BY r.offer_code ORDER BY r.seq) AS old_price
    FROM requests r
    JOIN offers o ON o.code = r.offer_code
    WHERE r.kind = 'update_offer_price' AND r.price > 0
      AND (r.price = o.price OR greatest(r.price, o.price) < 99999999.995)
)
SELECT r.seq, r.offer_code, coalesce(u.price, o.price) AS quoted_price, u.seq AS price_seq,
       coalesce((SELECT arg_max(price, seq) FROM price_updates WHERE offer_code = o.code), o.price)
           AS final_price
FROM requests r
JOIN offers o ON o.code = r.offer_code
ASOF LEFT JOIN (FROM price_updates WHERE price <> old_price) u
    ON u.offer_code = r.offer_code AND u.seq < r.seq
WHERE r.kind = 'add_subscription'
