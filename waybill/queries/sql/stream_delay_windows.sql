SELECT supplier, time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(back) AS window_start,
       count(*) AS delayed_orders, avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days
FROM {{clean_events}}, (VALUES (0), (6), (12), (18)) AS starts (back)
WHERE event_type = 'order_delayed' AND supplier IS NOT NULL
GROUP BY ALL
