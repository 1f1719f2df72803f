-- Every day from the first arrival to the last.
SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS day FROM bronze_events
