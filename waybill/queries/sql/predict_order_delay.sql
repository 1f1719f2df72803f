WITH events AS {{clean_events}}
SELECT order_id, supplier, delay_count > 0 AS was_delayed FROM {{orders}} WHERE ordered_at >= TIMESTAMP '2026-04-06'
