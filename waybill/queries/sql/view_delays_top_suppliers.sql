SELECT name AS supplier, sum(delayed_orders)::BIGINT AS delayed_events,
       sum(f.avg_delay_days * 10000)::BIGINT / (10000 * count(*)) AS avg_delay_days,
       rank() OVER (
           ORDER BY sum(f.avg_delay_days * 10000)::BIGINT / count(*) DESC, sum(delayed_orders) DESC) AS position
FROM orders_delayed_daily f JOIN suppliers ON suppliers.id = supplier_id
GROUP BY name
