WITH events AS {{clean_events}}
SELECT * RENAME (expected_at AS expected_delivery),
       (epoch_us(final_delivery) - epoch_us(expected_at)) // 86400000000 AS slip_days
FROM {{orders}}
