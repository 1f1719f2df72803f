-- Who supplies what, with the number of orders.
SELECT supplier, sku, count(*) AS weight
FROM {{clean_events}}
WHERE event_type = 'order_created' AND supplier <> '' AND sku <> ''
GROUP BY ALL
