SELECT request, id, day, owner_id AS supplier_id, event_count AS delayed_orders,
       avg_delay_days::DOUBLE AS avg_delay_days, created_at
FROM {{answered_requests}}
WHERE fact = 'orders_delayed'
