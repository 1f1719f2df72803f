WITH events AS {{silver}}
SELECT total_orders, total_qty, avg_per_supplier FROM {{kpis}}
