WITH events AS {{clean_events}}
SELECT day, name AS supplier, event_count AS total_orders, total_qty, created_at, action
FROM {{merged_facts}}
WHERE fact = 'orders_created'
