SELECT * EXCLUDE (expected_at, old_at, new_at, delay_days), rank() OVER (ORDER BY timestamp NULLS LAST) AS position
FROM {{silver}}
