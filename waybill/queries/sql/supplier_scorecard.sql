WITH events AS (
    SELECT *, event_type = 'order_created' AS is_order, event_type = 'order_delayed' AS is_delay,
           bool_or(event_type = 'order_delayed') OVER (PARTITION BY order_id) AS ever_delayed
    FROM {{clean_events}}
)
SELECT supplier, count(*) FILTER (is_order) AS orders, coalesce(sum(qty) FILTER (is_order), 0)::BIGINT AS total_qty,
       count(DISTINCT sku) FILTER (is_order) AS skus, count(*) FILTER (is_delay) AS delays,
       count(DISTINCT order_id) FILTER (is_order AND ever_delayed)
           / nullif(count(DISTINCT order_id) FILTER (is_order), 0) AS delayed_share,
       avg(delay_days) FILTER (is_delay) AS mean_delay_days,
       median(delay_days::DOUBLE) FILTER (is_delay) AS median_delay_days,
       count(*) FILTER (event_type = 'inventory_low') AS alerts
FROM events
WHERE supplier IS NOT NULL
GROUP BY ALL
