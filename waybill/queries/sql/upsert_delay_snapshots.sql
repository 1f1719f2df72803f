WITH events AS (SELECT * REPLACE (ingest_date AS date) FROM {{silver_by_arrival}})
SELECT day, name AS supplier, event_count AS delayed_orders, avg_delay_days, created_at, action
FROM {{merged_facts}}
WHERE fact = 'orders_delayed'
