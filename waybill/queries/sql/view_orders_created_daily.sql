SELECT day, name AS supplier, total_orders::BIGINT AS total_orders, total_qty::BIGINT AS total_qty,
       row_number() OVER (ORDER BY day DESC, name) AS position
FROM orders_created_daily JOIN suppliers ON suppliers.id = supplier_id
