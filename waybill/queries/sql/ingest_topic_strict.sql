WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY origin ORDER BY position) - 1) // 10 AS flush FROM {{messages}}
)
SELECT origin AS partition_no, min(position) AS first_offset, max(position) AS last_offset, count(*) AS messages,
       if(count(reason) = 0, count(*), 0) AS stored_rows,
       if(count(reason) = 0, min(timestamp), NULL) AS earliest_event,
       if(count(reason) = 0, max(timestamp), NULL) AS latest_event,
       min(position) FILTER (reason IS NOT NULL) AS bad_offset,
       arg_min(reason, position) FILTER (reason IS NOT NULL) AS reason
FROM numbered
GROUP BY origin, flush
