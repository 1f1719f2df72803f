SELECT * EXCLUDE (happened_at, expected_at, old_at, new_at, delay_days, ingest_date),
       'bad_timestamp' AS reason, ingest_date
FROM {{typed_bronze}}
WHERE timestamp IS NOT NULL AND happened_at IS NULL
