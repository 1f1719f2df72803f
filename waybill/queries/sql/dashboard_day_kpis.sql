SELECT ingest_date,
       coalesce(sum(event_count) FILTER (gold_table = 'orders_created'), 0)::BIGINT AS total_orders,
       coalesce(sum(total_qty), 0)::BIGINT AS total_qty,
       total_orders / nullif(count(DISTINCT [name]) FILTER (gold_table = 'orders_created'), 0) AS avg_per_supplier,
       coalesce(sum(event_count) FILTER (gold_table = 'orders_delayed'), 0)::BIGINT AS total_delayed,
       avg(avg_delay_days) AS avg_delay,
       coalesce(sum(event_count) FILTER (gold_table = 'inventory_alerts'), 0)::BIGINT AS total_alerts,
       min(min_threshold) AS min_threshold
FROM (SELECT DISTINCT ingest_date FROM bronze_events) LEFT JOIN {{arrival_gold}} USING (ingest_date)
GROUP BY ALL
