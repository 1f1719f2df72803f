-- The seven headline figures of the enclosing `events`.
SELECT coalesce(sum(n) FILTER (gold_table = 'orders_created'), 0)::BIGINT AS total_orders,
       coalesce(sum(units), 0)::BIGINT AS total_qty,
       avg(n) FILTER (gold_table = 'orders_created') AS avg_per_supplier,
       coalesce(sum(n) FILTER (gold_table = 'orders_delayed'), 0)::BIGINT AS total_delayed,
       avg(days) AS avg_delay,
       coalesce(sum(n) FILTER (gold_table = 'inventory_alerts'), 0)::BIGINT AS total_alerts,
       min(level) AS min_threshold
FROM (
    SELECT gold_table, count(*) AS n, sum(units) AS units, avg(days) AS days, min(level) AS level
    FROM {{metric_inputs}}
    GROUP BY gold_table, name
)
