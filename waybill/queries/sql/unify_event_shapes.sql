WITH records AS (SELECT file_name AS origin, line_no AS position, line_text AS text FROM landing_lines),
kinds AS (
    SELECT key, origin,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
                WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
                WHEN type <> 'NULL' THEN 'number' END AS kind
    FROM {{json_entries}}
    WHERE key IS NOT NULL
)
SELECT key AS field,
       CASE WHEN count(DISTINCT kind) = 1 THEN any_value(kind)
            WHEN bool_and(kind IN ('integer', 'number')) THEN 'number' ELSE 'string' END AS column_type,
       count(*) AS records, count(kind) AS non_null, count(DISTINCT origin) AS files
FROM kinds
GROUP BY key
