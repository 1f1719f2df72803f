-- The true counts. The sketches give exactly these up to 16,384 distinct values.
SELECT event_type, week, count(DISTINCT order_id) AS orders, count(DISTINCT supplier) AS suppliers,
       count(DISTINCT sku) AS skus
FROM (SELECT *, date_trunc('week', date)::DATE AS week FROM {{clean_events}})
GROUP BY event_type, ROLLUP (week)
