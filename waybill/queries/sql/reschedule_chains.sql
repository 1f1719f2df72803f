WITH RECURSIVE events AS MATERIALIZED {{clean_events}},
chain AS (
    SELECT order_id, delay_count, 0::BIGINT AS links, ordered_at AS moment, expected_at AS promise
    FROM {{orders}}
    WHERE expected_at IS NOT NULL AND delay_count > 0
    UNION ALL
    SELECT order_id, delay_count, links + 1, timestamp, new_at
    FROM chain JOIN events USING (order_id)
    WHERE event_type = 'order_delayed' AND timestamp > moment AND old_at = promise AND new_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp, new_at) = 1
)
SELECT order_id, links, promise AS chain_delivery, delay_count - links AS unlinked_delays
FROM chain
QUALIFY links = max(links) OVER (PARTITION BY order_id)
