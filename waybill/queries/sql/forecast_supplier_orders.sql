SELECT supplier_id, day, coalesce(total_orders, 0)::BIGINT AS actual_orders
FROM (
    SELECT DISTINCT supplier_id, DATE '2026-02-23' + unnest(range(7))::INT AS day
    FROM orders_created_daily history
    WHERE history.day < DATE '2026-02-23'
) LEFT JOIN orders_created_daily USING (supplier_id, day)
