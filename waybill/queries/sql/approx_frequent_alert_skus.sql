SELECT sku, count(*) AS alerts, sum(count(*)) OVER ()::BIGINT AS total_alerts
FROM bronze_events
WHERE event_type = 'inventory_low' AND sku IS NOT NULL
GROUP BY sku
QUALIFY 500 * alerts >= total_alerts
