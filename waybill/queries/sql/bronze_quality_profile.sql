SELECT event_type, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(value) FILTER (invalid) AS invalid_time_count,
       count(DISTINCT value) AS distinct_count
FROM {{typed_bronze}},
LATERAL (VALUES
    ('event_id', event_id, false), ('event_type', event_type, false),
    ('timestamp', timestamp, happened_at IS NULL), ('supplier', supplier, false), ('sku', sku, false),
    ('qty', qty::VARCHAR, false), ('order_id', order_id, false),
    ('expected_delivery', expected_delivery, expected_at IS NULL), ('old_delivery', old_delivery, old_at IS NULL),
    ('new_delivery', new_delivery, new_at IS NULL), ('threshold', threshold::VARCHAR, false)
) AS fields (field, value, invalid)
GROUP BY ALL
