SELECT sku, bool_or(event_type = 'inventory_low' AND date BETWEEN '2026-04-20' AND '2026-04-26') AS had_alert
FROM {{clean_events}}
WHERE sku IS NOT NULL
GROUP BY ALL
HAVING min(date) < DATE '2026-04-20'
