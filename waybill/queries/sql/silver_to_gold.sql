WITH events AS {{clean_events}}
SELECT gold_table, date, name, count(*) AS event_count, sum(units)::BIGINT AS total_qty,
       avg(days) AS avg_delay_days, min(level) AS min_threshold
FROM {{metric_inputs}}
GROUP BY ALL
