WITH findings (table_name, row_key, rule) AS (
    SELECT 'transport_types', code::VARCHAR, 'capacity'
        FROM transport_types WHERE capacity <= 0
    UNION SELECT 'transport_types', code::VARCHAR, 'avg_interval'
        FROM transport_types WHERE avg_interval <= 0
    UNION SELECT 'fare_zones', id::VARCHAR, 'price'
        FROM fare_zones WHERE price <= 0
    UNION SELECT 'staff_contracts', id::VARCHAR, 'date_end'
        FROM staff_contracts WHERE date_end <= date_start
    UNION SELECT 'journeys', id::VARCHAR, 'end_time'
        FROM journeys WHERE end_time <= start_time
    UNION SELECT 'journeys', id::VARCHAR, 'duration'
        FROM journeys WHERE end_time > start_time + INTERVAL 24 HOUR
    UNION SELECT 'offers', code::VARCHAR, 'price'
        FROM offers WHERE price <= 0
    UNION SELECT 'offers', code::VARCHAR, 'duration_months'
        FROM offers WHERE duration_months <= 0
    UNION SELECT 'offers', code::VARCHAR, 'zone_to'
        FROM offers WHERE zone_to < zone_from
    UNION SELECT 'subscriptions', id::VARCHAR, 'status'
        FROM subscriptions WHERE status NOT IN ('Registered', 'Pending', 'Incomplete')
    UNION SELECT 'bills', id::VARCHAR, 'bill_month'
        FROM bills WHERE bill_month NOT BETWEEN 1 AND 12
    UNION SELECT 'bills', id::VARCHAR, 'amount'
        FROM bills WHERE amount < 0
    UNION SELECT 'bills', id::VARCHAR, 'discount_applied'
        FROM bills WHERE discount_applied NOT BETWEEN 0 AND 100
    UNION SELECT 'services', id::VARCHAR, 'discount'
        FROM services WHERE discount NOT BETWEEN 0 AND 100
)
FROM findings
