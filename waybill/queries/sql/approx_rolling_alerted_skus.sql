-- The true counts. The sketches give exactly these up to 16,384 distinct values.
SELECT day, count(DISTINCT sku) FILTER (date = day) AS skus_1d,
       count(DISTINCT sku) FILTER (date > day - 7) AS skus_7d, count(DISTINCT sku) AS skus_28d
FROM {{arrival_days}}
LEFT JOIN (SELECT DISTINCT date, sku FROM {{clean_events}} WHERE event_type = 'inventory_low')
    ON date BETWEEN day - 27 AND day
GROUP BY day
