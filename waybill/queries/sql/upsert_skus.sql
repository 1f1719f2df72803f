SELECT sku_code, false AS is_new FROM skus
UNION ALL
SELECT DISTINCT sku, true
FROM {{clean_events}} ANTI JOIN skus ON sku_code = sku
WHERE event_type = 'inventory_low' AND sku IS NOT NULL
