-- Every link in both directions.
WITH links AS {{links}}
SELECT 'supplier' AS kind, supplier AS name, 'sku' AS to_kind, sku AS to_name, weight FROM links
UNION ALL
SELECT 'sku', sku, 'supplier', supplier, weight FROM links
