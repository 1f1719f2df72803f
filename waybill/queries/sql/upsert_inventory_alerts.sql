WITH events AS {{clean_events}}
SELECT day, name AS sku_code, event_count AS low_stock_alerts, min_threshold, created_at, action
FROM {{merged_facts}}
WHERE fact = 'inventory_alerts'
