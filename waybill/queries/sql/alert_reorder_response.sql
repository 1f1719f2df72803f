WITH events AS (SELECT * FROM {{clean_events}} WHERE sku IS NOT NULL)
SELECT event_id, a.sku, timestamp AS alerted_at, reordered_at, reorder_qty,
       (epoch_us(reordered_at) - epoch_us(timestamp)) // 1000000 AS wait_seconds
FROM (SELECT * FROM events WHERE event_type = 'inventory_low') a
ASOF LEFT JOIN (
    SELECT sku, timestamp AS reordered_at, coalesce(sum(qty), 0)::BIGINT AS reorder_qty
    FROM events
    WHERE event_type = 'order_created'
    GROUP BY ALL
) o ON a.sku = o.sku AND timestamp <= reordered_at
