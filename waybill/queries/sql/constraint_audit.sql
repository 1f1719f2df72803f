WITH checked AS (
    SELECT 'suppliers' AS table_name, id, name AS natural_key, id || name AS whole, NULL::BOOLEAN AS orphan
    FROM suppliers
    UNION ALL
    SELECT 'skus', id, sku_code, id || sku_code, NULL FROM skus
    UNION ALL
    SELECT fact || '_daily', id, day || '/' || owner_id,
           id || '/' || day || owner_id || event_count || created_at
               || coalesce(total_qty::VARCHAR, avg_delay_days::VARCHAR, min_threshold::VARCHAR),
           owner_id IS NOT NULL AND name IS NULL
    FROM {{stored_facts}}
), counts AS (
    SELECT table_name, count(checked.table_name) AS rows_checked,
           count(checked.table_name) - count(whole) AS not_null,
           count(id) - count(DISTINCT id) AS primary_key,
           count(natural_key) - count(DISTINCT natural_key) AS "unique",
           if(table_name LIKE '%daily', count(*) FILTER (orphan), NULL) AS foreign_key
    FROM (VALUES ('suppliers'), ('skus'), ('orders_created_daily'), ('orders_delayed_daily'),
                 ('inventory_alerts_daily')) AS tables (table_name)
    LEFT JOIN checked USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rule, rows_checked, violations
FROM counts UNPIVOT (violations FOR rule IN (not_null, primary_key, "unique", foreign_key))
