SELECT 'topic' AS source, origin::VARCHAR AS origin, position, reason, raw FROM {{messages}} WHERE reason IS NOT NULL
UNION ALL
SELECT 'file', origin, position, reason, raw FROM {{lines}} WHERE reason IS NOT NULL
