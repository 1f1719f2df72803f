SELECT day, sku_code, sum(low_stock_alerts)::BIGINT AS alerts, min(min_threshold)::BIGINT AS min_threshold,
       rank() OVER (ORDER BY day DESC, sum(low_stock_alerts) DESC) AS position
FROM inventory_alerts_daily JOIN skus ON skus.id = sku_id
GROUP BY day, sku_code
