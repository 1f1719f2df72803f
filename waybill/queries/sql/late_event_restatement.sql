WITH events AS (
    SELECT * EXCLUDE (ingest_date), min(ingest_date) <= DATE '2026-03-26' AS in_first_load
    FROM {{silver_by_arrival}}
    GROUP BY ALL
)
SELECT date AS day, supplier, nullif(count(*) FILTER (in_first_load), 0) AS orders_before,
       sum(coalesce(qty, 0)) FILTER (in_first_load)::BIGINT AS qty_before,
       count(*) AS orders_after, sum(coalesce(qty, 0))::BIGINT AS qty_after
FROM events
WHERE event_type = 'order_created' AND supplier IS NOT NULL AND date <= DATE '2026-03-26'
GROUP BY ALL
HAVING NOT bool_and(in_first_load)
