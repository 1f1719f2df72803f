WITH sent AS MATERIALIZED (
    SELECT * REPLACE ('topic:' || origin AS origin) FROM {{messages}}
    UNION ALL BY NAME
    SELECT * REPLACE ('file:' || origin AS origin) FROM {{lines}}
), repaired AS MATERIALIZED (
    WITH records AS (
        SELECT origin, position, record_text AS text
        FROM (
            SELECT 'topic:' || partition_no AS origin, msg_offset AS position, * FROM message_repairs
            UNION ALL BY NAME
            SELECT 'file:' || file_name AS origin, line_no AS position, * FROM line_repairs
        ) SEMI JOIN (FROM sent WHERE reason IS NOT NULL) USING (origin, position)
        QUALIFY row_number() OVER (PARTITION BY origin, position ORDER BY repaired_at DESC, repair_id DESC) = 1
    )
    SELECT * FROM {{decoded}}
), earlier AS (
    WITH feed AS (FROM sent), events AS {{distinct_events}}
    SELECT fact, day, name, event_count AS count_before FROM {{daily_facts}}
), later AS (
    WITH feed AS (FROM sent UNION ALL BY NAME FROM repaired), events AS {{distinct_events}}
    SELECT * FROM {{daily_facts}}
)
SELECT fact, day, name, count_before, event_count, total_qty, avg_delay_days, min_threshold
FROM later LEFT JOIN earlier USING (fact, day, name)
WHERE count_before IS DISTINCT FROM event_count
