SELECT supplier, count(*) AS supplier_orders, coalesce(sum(qty), 0)::BIGINT AS supplier_qty,
       avg(count(*)) OVER () AS avg_per_supplier
FROM {{silver}}
WHERE event_type = 'order_created'
GROUP BY supplier
