SELECT * EXCLUDE (expected_at, old_at, new_at, delay_days) FROM {{silver}}
