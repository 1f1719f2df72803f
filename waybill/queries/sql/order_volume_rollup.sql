SELECT ['supplier_sku_week', NULL, 'supplier_week', 'supplier', 'sku_week', 'sku', 'week', 'all']
           [grouping(supplier, sku, week) + 1] AS level,
       supplier, sku, week, count(*) AS total_orders, coalesce(sum(qty), 0)::BIGINT AS total_qty,
       count(DISTINCT order_id) AS distinct_orders
FROM (SELECT *, date_trunc('week', date)::DATE AS week FROM {{clean_events}} WHERE event_type = 'order_created')
GROUP BY GROUPING SETS ((supplier, sku, week), (supplier, week), (sku, week), (supplier), (sku), (week), ())
HAVING count(*) > 0
