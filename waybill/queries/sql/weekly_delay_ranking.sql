WITH ranked AS (
    SELECT week, name AS supplier, rank() OVER (PARTITION BY week ORDER BY sum(n) DESC) AS position,
           sum(n)::BIGINT AS delayed_orders, sum(days * n)::DOUBLE / nullif(sum(n), 0) AS avg_delay_days
    FROM (
        SELECT date_trunc('week', day)::DATE AS week, name, delayed_orders::BIGINT AS n, avg_delay_days AS days
        FROM orders_delayed_daily JOIN suppliers ON suppliers.id = supplier_id
    )
    GROUP BY week, name
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked LEFT JOIN ranked earlier ON earlier.supplier = ranked.supplier AND earlier.week = ranked.week - 7
WHERE ranked.position <= 10
