SELECT event_id, timestamp, supplier, order_id, old_at AS old_delivery, new_at AS new_delivery, delay_days
FROM {{clean_events}}
WHERE event_type = 'order_delayed'
