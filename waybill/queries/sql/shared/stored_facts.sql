-- The three stored fact tables, stacked. The name is null for an unlisted owner.
SELECT fact, id, day, owner_id, name, event_count::BIGINT AS event_count, total_qty::BIGINT AS total_qty,
       avg_delay_days, min_threshold::BIGINT AS min_threshold, make_timestamp(epoch_us(created_at)) AS created_at
FROM (
    SELECT 'orders_created' AS fact, f.*, supplier_id AS owner_id, name, total_orders AS event_count
    FROM orders_created_daily f LEFT JOIN suppliers c ON c.id = supplier_id
    UNION ALL BY NAME
    SELECT 'orders_delayed' AS fact, f.*, supplier_id AS owner_id, name, delayed_orders AS event_count
    FROM orders_delayed_daily f LEFT JOIN suppliers c ON c.id = supplier_id
    UNION ALL BY NAME
    SELECT 'inventory_alerts' AS fact, f.*, sku_id AS owner_id, sku_code AS name, low_stock_alerts AS event_count
    FROM inventory_alerts_daily f LEFT JOIN skus c ON c.id = sku_id
)
