WITH events AS {{clean_events}}
SELECT day, name AS supplier, event_count AS delayed_orders, avg_delay_days, created_at, action
FROM {{merged_facts}}
WHERE fact = 'orders_delayed'
