SELECT supplier, date, count(*) AS total_orders, coalesce(sum(qty), 0)::BIGINT AS total_qty
FROM {{silver}}
WHERE event_type = 'order_created'
GROUP BY ALL
