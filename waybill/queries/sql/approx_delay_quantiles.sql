SELECT supplier, count(*) AS delays
FROM {{clean_events}}
WHERE event_type = 'order_delayed' AND supplier IS NOT NULL AND delay_days IS NOT NULL
GROUP BY ROLLUP (supplier)
HAVING count(*) > 0
