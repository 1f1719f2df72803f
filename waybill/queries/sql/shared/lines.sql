-- Every file line that is not blank, decoded.
WITH records AS (
    SELECT file_name AS origin, line_no AS position, encode(line_text) AS raw, line_text AS text,
           make_timestamp(epoch_us(max(landed_at) OVER (PARTITION BY file_name)))::DATE AS ingest_date
    FROM landing_lines
    QUALIFY NOT regexp_full_match(line_text, '[ \t]*')
)
SELECT * FROM {{decoded}}
