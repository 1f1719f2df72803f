WITH lags AS (
    SELECT ingest_date AS day, date, (epoch_us(received_at) - epoch_us(timestamp)) / 1000000 AS seconds
    FROM {{messages}} JOIN topic_messages ON partition_no = origin AND msg_offset = position
    WHERE reason IS NULL AND timestamp IS NOT NULL
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY day ORDER BY seconds) // count(*) OVER (PARTITION BY day) AS share
    FROM lags
)
SELECT day, count(*) AS messages, count(*) FILTER (seconds < 0) AS early, count(*) FILTER (date < day) AS late,
       count(DISTINCT date) FILTER (date < day) AS restated_days,
       min(seconds) FILTER (share >= 50) AS p50_seconds, min(seconds) FILTER (share >= 95) AS p95_seconds,
       min(seconds) FILTER (share >= 99) AS p99_seconds, max(seconds) AS max_seconds
FROM ranked
GROUP BY day
