SELECT event_id, timestamp, supplier, delay_days AS actual_days
FROM {{clean_events}}
WHERE event_type = 'order_delayed' AND timestamp >= TIMESTAMP '2026-04-06'
