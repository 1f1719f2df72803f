SELECT supplier_id, date_trunc('month', day)::DATE AS month, name AS supplier,
       coalesce(sum(f.total_orders), 0)::BIGINT AS total_orders,
       coalesce(sum(f.delayed_orders), 0)::BIGINT AS delayed_orders,
       coalesce(sum(f.delayed_orders), 0) / nullif(sum(f.total_orders), 0) AS delays_per_order,
       avg(avg_delay_days) AS unweighted_delay_days,
       sum(avg_delay_days * f.delayed_orders::BIGINT)::DOUBLE / nullif(sum(f.delayed_orders), 0) AS weighted_delay_days
FROM (SELECT * FROM orders_created_daily UNION ALL BY NAME SELECT * FROM orders_delayed_daily) f
LEFT JOIN suppliers ON suppliers.id = supplier_id
GROUP BY 1, 2, 3
