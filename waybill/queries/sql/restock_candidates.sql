WITH events AS {{clean_events}}, clock AS (SELECT (max(ingest_date) + 1)::TIMESTAMP AS now FROM bronze_events)
SELECT sku, alerts, last_alert_at, count(order_id) AS inbound_orders, coalesce(sum(qty), 0)::BIGINT AS inbound_qty,
       min(final_delivery) AS next_delivery
FROM (
    SELECT sku, count(*) AS alerts, max(timestamp) AS last_alert_at
    FROM events, clock
    WHERE event_type = 'inventory_low' AND sku IS NOT NULL AND timestamp >= now - INTERVAL 7 DAY AND timestamp < now
    GROUP BY ALL
) LEFT JOIN (SELECT * FROM {{orders}}, clock WHERE ordered_at < now AND final_delivery >= now) USING (sku)
GROUP BY ALL
