WITH events AS (SELECT *, row_number() OVER () AS event_no FROM {{clean_events}})
SELECT d.event_id, d.timestamp, d.order_id, d.supplier, sku, d.delay_days, count(*) AS recent_alerts,
       max(a.timestamp) AS last_alert_at
FROM events d JOIN events a USING (sku)
WHERE d.event_type = 'order_delayed' AND d.delay_days >= 1 AND a.event_type = 'inventory_low'
  AND a.timestamp BETWEEN d.timestamp - INTERVAL 72 HOUR AND d.timestamp
GROUP BY d.event_no, 1, 2, 3, 4, 5, 6
