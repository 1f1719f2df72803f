WITH marked AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER timeline + INTERVAL 6 HOUR, true) AS starts
    FROM {{clean_events}}
    WHERE event_type = 'inventory_low' AND sku IS NOT NULL
    WINDOW timeline AS (PARTITION BY sku ORDER BY timestamp)
)
SELECT sku, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS alerts,
       min(threshold) AS min_threshold
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY sku ORDER BY timestamp) AS episode FROM marked)
GROUP BY sku, episode
