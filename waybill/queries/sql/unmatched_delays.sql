WITH events AS {{clean_events}}
SELECT event_id, timestamp, order_id, d.supplier,
       CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN ordered_at IS NULL THEN 'unknown_order'
            WHEN timestamp < ordered_at THEN 'before_order'
            WHEN d.supplier <> o.supplier THEN 'other_supplier' END AS reason,
       ordered_at, o.supplier AS order_supplier
FROM events d LEFT JOIN {{orders}} o USING (order_id)
WHERE event_type = 'order_delayed' AND reason IS NOT NULL
