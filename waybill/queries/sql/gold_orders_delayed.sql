SELECT supplier, count(*) AS delayed_orders, avg(delay_days) AS avg_delay_days,
       rank() OVER (ORDER BY count(*) DESC) AS position
FROM {{silver}}
WHERE event_type = 'order_delayed'
GROUP BY supplier
