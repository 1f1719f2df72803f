-- The distinct complete rows of each arrival day.
SELECT DISTINCT * EXCLUDE (happened_at) REPLACE (happened_at AS timestamp), happened_at::DATE AS date
FROM {{typed_bronze}} AS bronze
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND bronze.timestamp IS NOT NULL
