SELECT CASE gold_table WHEN 'orders_created' THEN 'orders_time_series'
                       WHEN 'orders_delayed' THEN 'delays_by_supplier' ELSE 'alerts_by_sku' END AS chart,
       name, date, event_count, total_qty, min_threshold
FROM {{arrival_gold}}
WHERE ingest_date = DATE '2026-03-27'
