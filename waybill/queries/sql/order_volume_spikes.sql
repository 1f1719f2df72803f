WITH baselines AS (
    SELECT today.supplier_id, today.day, today.total_orders::BIGINT AS total_orders,
           coalesce(earlier.total_orders, 0)::HUGEINT AS n
    FROM orders_created_daily today
    CROSS JOIN range(1, 29) AS ages (age)
    LEFT JOIN orders_created_daily earlier
        ON earlier.supplier_id = today.supplier_id AND earlier.day = today.day - age::INT
    WHERE today.day >= (SELECT min(day) + 28 FROM orders_created_daily)
)
SELECT supplier_id, day, total_orders, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_sd,
       (total_orders - avg(n)) / stddev_pop(n) AS z_score
FROM baselines
GROUP BY supplier_id, day, total_orders
HAVING min(n) < max(n) AND 28 * total_orders > sum(n)
   AND (28 * total_orders - sum(n)) * (28 * total_orders - sum(n)) > 9 * (28 * sum(n * n) - sum(n) * sum(n))
