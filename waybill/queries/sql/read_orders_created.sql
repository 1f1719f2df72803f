SELECT request, id, day, owner_id AS supplier_id, event_count AS total_orders, total_qty, created_at
FROM {{answered_requests}}
WHERE fact = 'orders_created'
