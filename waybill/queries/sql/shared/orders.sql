-- Each order among the enclosing `events`, with its delays and its last promise.
SELECT order_id, supplier, sku, qty, timestamp AS ordered_at, expected_at,
       coalesce(delay_count, 0) AS delay_count, coalesce(promise, expected_at) AS final_delivery
FROM (
    SELECT * FROM events
    WHERE event_type = 'order_created' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY timestamp, event_id, supplier, sku, qty, expected_delivery) = 1
) LEFT JOIN (
    SELECT order_id, count(*) AS delay_count,
           first(new_at ORDER BY timestamp DESC, new_at DESC) FILTER (new_at IS NOT NULL) AS promise
    FROM events
    WHERE event_type = 'order_delayed'
    GROUP BY ALL
) USING (order_id)
