WITH totals AS (
    SELECT sku, sum(qty) FILTER (event_type = 'order_created' AND qty > 0)::BIGINT AS total_qty,
           count(*) FILTER (event_type = 'inventory_low') AS alerts
    FROM {{clean_events}}
    WHERE sku IS NOT NULL
    GROUP BY ALL
)
SELECT sku, total_qty, total_qty / sum(total_qty) OVER () AS share,
       coalesce(sum(total_qty) OVER larger, 0) / sum(total_qty) OVER () AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class, alerts
FROM totals
WHERE total_qty IS NOT NULL
WINDOW larger AS (ORDER BY total_qty DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
