SELECT name, false AS is_new FROM suppliers
UNION ALL
SELECT DISTINCT supplier, true
FROM {{clean_events}} ANTI JOIN suppliers ON name = supplier
WHERE event_type IN ('order_created', 'order_delayed') AND supplier IS NOT NULL
