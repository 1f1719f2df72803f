SELECT event_id, count(*) AS events, count(DISTINCT event_type) AS event_types,
       count(DISTINCT supplier) AS suppliers, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM {{clean_events}}
GROUP BY ALL
HAVING count(*) > 1
