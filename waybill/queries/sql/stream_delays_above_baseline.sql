SELECT event_id, timestamp, supplier, order_id, delay_days, days::DOUBLE / delays AS baseline_days
FROM {{topic_events}}
JOIN (
    SELECT name AS supplier, sum(avg_delay_days * delayed_orders::BIGINT) AS days, sum(delayed_orders) AS delays
    FROM orders_delayed_daily JOIN suppliers ON suppliers.id = supplier_id
    GROUP BY ALL
) USING (supplier)
WHERE event_type = 'order_delayed' AND delays > 0 AND delay_days * delays > days
