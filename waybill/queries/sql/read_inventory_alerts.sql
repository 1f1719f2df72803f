SELECT request, id, day, owner_id AS sku_id, event_count AS low_stock_alerts, min_threshold, created_at
FROM {{answered_requests}}
WHERE fact = 'inventory_alerts'
