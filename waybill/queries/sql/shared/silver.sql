-- The distinct complete rows of all history.
SELECT DISTINCT * EXCLUDE (ingest_date) FROM {{silver_by_arrival}}
