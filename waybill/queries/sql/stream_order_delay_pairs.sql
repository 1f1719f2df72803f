WITH events AS {{clean_events}}
SELECT order_id, c.supplier, c.sku, c.qty, c.timestamp AS ordered_at, d.event_id AS delay_event_id,
       d.timestamp AS delayed_at, d.delay_days
FROM events c JOIN events d USING (order_id)
WHERE c.event_type = 'order_created' AND d.event_type = 'order_delayed'
  AND d.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 336 HOUR
