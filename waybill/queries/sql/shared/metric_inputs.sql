-- The enclosing `events` that reach Gold, each with its table, its name and only that table's measure.
SELECT events.*, gold_table, if(event_type = 'inventory_low', sku, supplier) AS name,
       if(event_type = 'order_created', coalesce(qty, 0), NULL) AS units,
       if(event_type = 'order_delayed', delay_days, NULL) AS days,
       if(event_type = 'inventory_low', threshold, NULL) AS level
FROM events
JOIN (VALUES ('order_created', 'orders_created'), ('order_delayed', 'orders_delayed'),
             ('inventory_low', 'inventory_alerts')) AS routes (event_type, gold_table) USING (event_type)
