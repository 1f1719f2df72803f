-- The three Gold tables of each arrival day, stacked.
WITH events AS {{silver_by_arrival}}
SELECT ingest_date, gold_table, name, if(gold_table = 'orders_created', date, NULL) AS date,
       count(*) AS event_count, sum(units)::BIGINT AS total_qty, avg(days) AS avg_delay_days,
       min(level) AS min_threshold
FROM {{metric_inputs}}
GROUP BY 1, 2, 3, 4
