-- The facts that the enclosing `events` give. The mean is rounded in whole numbers, halves away from zero.
-- A row whose mean does not fit its column is left out.
SELECT * REPLACE (avg_delay_days::DECIMAL(10, 4) AS avg_delay_days)
FROM (
    SELECT gold_table AS fact, date AS day, name, count(*) AS event_count, sum(units)::BIGINT AS total_qty,
           if(fact = 'orders_delayed',
              coalesce(sign(sum(days)) * ((20000 * abs(sum(days)) + count(days)) // (2 * nullif(count(days), 0))), 0)
                  ::DECIMAL(18, 0) * 0.0001,
              NULL) AS avg_delay_days,
           if(fact = 'inventory_alerts', coalesce(min(level), 0), NULL) AS min_threshold
    FROM {{metric_inputs}}
    WHERE name IS NOT NULL
    GROUP BY gold_table, date, name
)
WHERE coalesce(abs(avg_delay_days), 0) < 1000000
