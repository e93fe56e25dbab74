WITH zone_fares AS (
    SELECT low.id AS low_zone, high.id AS high_zone, sum(CAST(z.price AS DECIMAL(30, 12))) AS fare
    FROM fare_zones low
    JOIN fare_zones high ON low.id <= high.id
    JOIN fare_zones z ON z.id BETWEEN low.id AND high.id
    GROUP BY low.id, high.id
    HAVING count(*) = high.id - low.id + 1
),
rides AS (
    SELECT j.traveler_id, CAST(j.start_time AS DATE) AS day, f.*
    FROM (SELECT DISTINCT * FROM journeys) j
    LEFT JOIN stations a ON a.id = j.start_station
    LEFT JOIN stations b ON b.id = j.end_station
    LEFT JOIN zone_fares f
        ON f.low_zone = least(a.zone_id, b.zone_id) AND f.high_zone = greatest(a.zone_id, b.zone_id)
        AND a.id IS NOT NULL AND b.id IS NOT NULL
),
checked AS (
    SELECT r.*, EXISTS (
        FROM subscriptions s
        JOIN offers o ON o.code = s.offer_code
        WHERE s.traveler_id = r.traveler_id AND s.status = 'Registered'
          AND o.zone_from <= r.low_zone AND r.high_zone <= o.zone_to
          AND r.day >= s.date_subscribed
          AND r.day <= CAST(s.date_subscribed + to_months(o.duration_months) AS DATE)
    ) AS is_covered
    FROM rides r
)
SELECT traveler_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rides,
       count(*) - count(fare) AS unpriced, count(*) FILTER (is_covered) AS covered,
       CAST(coalesce(sum(fare) FILTER (NOT is_covered), 0) AS DOUBLE) AS zone_charge,
       CAST(10 * count(*) AS DOUBLE) AS flat_charge
FROM checked
GROUP BY ALL
