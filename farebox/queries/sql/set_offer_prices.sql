WITH price_updates AS (
    SELECT r.seq, r.received_at, r.offer_code, r.price,
           lag(r.price, 1, o.price) OVER (PARTITION BY r.offer_code ORDER BY r.seq) AS old_price
    FROM requests r
    JOIN offers o ON o.code = r.offer_code
    WHERE r.kind = 'update_offer_price' AND r.price > 0
      AND (r.price = o.price OR greatest(r.price, o.price) < 99999999.995)
),
decided AS (
    SELECT r.seq, u.old_price,
           coalesce((SELECT arg_max(price, seq) FROM price_updates WHERE offer_code = o.code), o.price)
               AS final_price,
           CASE WHEN r.price <= 0 THEN ['rejected', 'price is not positive']
                WHEN o.code IS NULL THEN ['rejected', 'unknown offer']
                WHEN r.price IS NULL THEN ['error', 'price is missing']
                WHEN u.seq IS NULL THEN ['error', 'price is too large for the history']
                ELSE ['ok', 'applied'] END AS verdict
    FROM requests r
    LEFT JOIN offers o ON o.code = r.offer_code
    LEFT JOIN price_updates u ON u.seq = r.seq
    WHERE r.kind = 'update_offer_price'
)
SELECT seq, verdict[1] AS outcome, verdict[2] AS reason, old_price, final_price FROM decided
