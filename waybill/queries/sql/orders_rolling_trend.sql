WITH calendar AS (
    SELECT supplier_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM orders_created_daily
    GROUP BY supplier_id
)
SELECT *, (orders_7d - previous_7d) / nullif(previous_7d, 0) AS growth
FROM (
    SELECT supplier_id, day, coalesce(total_orders, 0)::BIGINT AS orders,
           sum(total_orders) OVER by_day::BIGINT AS orders_to_date,
           coalesce(sum(total_orders) OVER (by_day ROWS 6 PRECEDING), 0)::BIGINT AS orders_7d,
           coalesce(sum(total_orders) OVER (by_day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)::BIGINT
               AS previous_7d
    FROM calendar LEFT JOIN orders_created_daily USING (supplier_id, day)
    WINDOW by_day AS (PARTITION BY supplier_id ORDER BY day)
)
