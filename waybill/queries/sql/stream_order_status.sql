SELECT order_id,
       CASE WHEN bool_and(event_type = 'order_created') THEN 'created'
            WHEN bool_and(event_type = 'order_delayed') THEN 'delay_only' ELSE 'delayed' END AS status,
       count(*) FILTER (event_type = 'order_delayed') AS delays, max(timestamp) AS last_event_at,
       first(promise ORDER BY timestamp DESC, promise DESC) FILTER (promise IS NOT NULL) AS promised_delivery
FROM (SELECT *, if(event_type = 'order_created', expected_at, new_at) AS promise FROM {{topic_events}})
WHERE event_type IN ('order_created', 'order_delayed') AND order_id IS NOT NULL
GROUP BY ALL
