SELECT supplier_id, ln(sum(total_orders)) AS log_orders,
       coalesce(sum(delayed_orders), 0) / sum(total_orders) AS delays_per_order,
       coalesce(sum(avg_delay_days * delayed_orders::BIGINT)::DOUBLE / nullif(sum(delayed_orders), 0), 0) AS delay_days
FROM (SELECT * FROM orders_created_daily UNION ALL BY NAME SELECT * FROM orders_delayed_daily)
GROUP BY ALL
HAVING sum(total_orders) >= 10
