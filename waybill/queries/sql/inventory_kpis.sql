WITH events AS {{silver}}
SELECT total_alerts, min_threshold FROM {{kpis}}
