SELECT origin AS partition_no, ingest_date AS day, count(*) AS messages,
       coalesce(sum(octet_length(raw)), 0)::BIGINT AS payload_bytes, count(reason) AS unsound,
       min(position) AS first_offset, max(position) AS last_offset,
       max(position) - min(position) + 1 - count(*) AS missing_offsets
FROM {{messages}}
GROUP BY ALL
