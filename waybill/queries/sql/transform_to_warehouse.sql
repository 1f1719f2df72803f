WITH events AS {{clean_events}}
SELECT * EXCLUDE (action) FROM {{merged_facts}}
