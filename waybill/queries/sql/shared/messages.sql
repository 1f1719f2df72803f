-- Every topic message, decoded.
WITH records AS (
    SELECT partition_no AS origin, msg_offset AS position, payload AS raw, try(decode(payload)) AS text,
           make_timestamp(epoch_us(received_at))::DATE AS ingest_date
    FROM topic_messages
)
SELECT * FROM {{decoded}}
