WITH events AS {{silver}}
SELECT total_delayed, avg_delay FROM {{kpis}}
