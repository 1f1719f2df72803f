WITH instants AS (
    SELECT sku, timestamp, min(threshold) AS level, count(*) AS n,
           level IS DISTINCT FROM lag(level) OVER (PARTITION BY sku ORDER BY timestamp) AS changes
    FROM {{clean_events}}
    WHERE event_type = 'inventory_low' AND sku IS NOT NULL AND threshold IS NOT NULL
    GROUP BY sku, timestamp
)
SELECT sku, version, min(level) AS threshold, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY sku ORDER BY version) AS valid_to, sum(n)::BIGINT AS alerts
FROM (SELECT *, sum(changes::INT) OVER (PARTITION BY sku ORDER BY timestamp)::BIGINT AS version FROM instants)
GROUP BY sku, version
