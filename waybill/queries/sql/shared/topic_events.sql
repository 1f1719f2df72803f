-- The distinct complete events on the topic.
WITH feed AS {{messages}}
SELECT * FROM {{distinct_events}}
