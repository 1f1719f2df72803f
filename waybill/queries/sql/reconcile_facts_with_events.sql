WITH events AS {{clean_events}},
counted AS (SELECT fact, day, name, event_count FROM {{daily_facts}}),
stored AS (SELECT fact, day, name, event_count AS stored_count FROM {{stored_facts}} WHERE name IS NOT NULL)
SELECT fact, day, name, stored_count, event_count,
       CASE WHEN stored_count IS NULL THEN 'missing_fact'
            WHEN event_count IS NULL THEN 'missing_events' ELSE 'differs' END AS status
FROM (SELECT * FROM stored FULL JOIN counted USING (fact, day, name))
SEMI JOIN (SELECT fact, day FROM stored INTERSECT SELECT fact, day FROM counted) USING (fact, day)
WHERE stored_count IS DISTINCT FROM event_count
