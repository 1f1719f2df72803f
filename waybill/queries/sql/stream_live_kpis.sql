WITH events AS {{topic_events}}
SELECT * FROM {{kpis}}
