SELECT sku, count(*) AS low_stock_alerts, min(threshold) AS min_threshold
FROM {{silver}}
WHERE event_type = 'inventory_low'
GROUP BY ALL
