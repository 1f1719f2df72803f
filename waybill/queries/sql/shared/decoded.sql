-- The enclosing `records` with their keys, their event fields, and the reason why each is unsound, if it is.
WITH fields AS (
    SELECT origin, position, list(key) AS keys,
           map_from_entries(list((key, value)) FILTER (key IS NOT NULL)) AS f,
           bool_or(key IN ('qty', 'threshold') AND type <> 'NULL'
                   AND (type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(value AS BIGINT) IS NULL)) AS bad_type
    FROM {{json_entries}}
    GROUP BY ALL
), bronze_events AS (
    SELECT * EXCLUDE (f),
           f['event_id'] AS event_id, f['event_type'] AS event_type, f['timestamp'] AS timestamp,
           f['supplier'] AS supplier, f['sku'] AS sku, try_cast(f['qty'] AS BIGINT) AS qty,
           f['order_id'] AS order_id, f['expected_delivery'] AS expected_delivery,
           f['old_delivery'] AS old_delivery, f['new_delivery'] AS new_delivery,
           try_cast(f['threshold'] AS BIGINT) AS threshold
    FROM records LEFT JOIN fields USING (origin, position)
)
SELECT * EXCLUDE (happened_at) REPLACE (happened_at AS timestamp), happened_at::DATE AS date,
       CASE WHEN keys IS NULL THEN 'malformed'
            WHEN bad_type THEN 'bad_type'
            WHEN typed.timestamp IS NOT NULL AND happened_at IS NULL THEN 'bad_timestamp' END AS reason
FROM {{typed_bronze}} AS typed
