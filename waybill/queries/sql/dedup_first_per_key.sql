SELECT * EXCLUDE (expected_at, old_at, new_at, delay_days, date),
       count(*) OVER (PARTITION BY event_id) - 1 AS dropped
FROM {{silver}}
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY timestamp, event_type, supplier, sku, qty, order_id, expected_delivery, old_delivery,
             new_delivery, threshold) = 1
