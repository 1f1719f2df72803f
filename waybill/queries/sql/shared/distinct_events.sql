-- The distinct complete events among the sound records of the enclosing `feed`.
SELECT DISTINCT event_id, event_type, timestamp, supplier, sku, qty, order_id, expected_delivery,
       old_delivery, new_delivery, threshold, date, expected_at, new_at, delay_days
FROM feed
WHERE reason IS NULL AND event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL
