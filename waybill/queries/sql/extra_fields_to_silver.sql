-- DuckDB would respell the escapes inside nested values, so they are hidden behind two private-use characters.
WITH records AS MATERIALIZED (
    SELECT * REPLACE (replace(replace(replace(text, '\\', repeat(chr(57344), 2)), '\"', chr(57344) || chr(57345)),
                              '\', chr(57344)) AS text)
    FROM {{lines}}
    WHERE reason IS NULL
), as_written AS (
    SELECT origin, position, type, translate(COLUMNS(['key', 'value']), chr(57344) || chr(57345), '\"')
    FROM {{json_entries}}
), unescaped AS (
    SELECT * REPLACE (('"' || key || '"') ->> '$' AS key,
                      if(type = 'VARCHAR', ('"' || value || '"') ->> '$', value) AS value)
    FROM as_written
), entries AS (
    SELECT *, bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OVER (PARTITION BY key) AS is_numeric
    FROM unescaped
    WHERE type <> 'NULL' AND key NOT IN ('event_id', 'event_type', 'timestamp', 'supplier', 'sku', 'qty', 'order_id',
                                         'expected_delivery', 'old_delivery', 'new_delivery', 'threshold')
), extras AS (
    SELECT origin, position,
           list({field: key, number_value: if(is_numeric, try_cast(value AS DOUBLE), NULL),
                 text_value: if(is_numeric, NULL, value)} ORDER BY key) AS extras
    FROM entries
    GROUP BY origin, position
), silver AS (
    SELECT DISTINCT event_id, event_type, timestamp, supplier, sku, qty, order_id, expected_delivery,
           old_delivery, new_delivery, threshold, extras
    FROM records LEFT JOIN extras USING (origin, position)
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL
)
SELECT event_id, timestamp, extra.field, extra.number_value, extra.text_value
FROM (SELECT event_id, timestamp, unnest(coalesce(extras, [NULL])) AS extra FROM silver)
