WITH feed AS {{lines}}, events AS {{distinct_events}}
SELECT * EXCLUDE (action) FROM {{merged_facts}}
