-- Per row of the enclosing `records` whose text is one strict JSON object: the last value of each key.
-- DuckDB accepts trailing commas, NaN and Infinity, so those are looked for with the strings emptied.
WITH objects AS MATERIALIZED (
    SELECT origin, position, text
    FROM records
    WHERE json_valid(text) AND regexp_matches(text, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
)
SELECT origin, position, entry.key, entry.type, entry.value ->> '$' AS value
FROM objects LEFT JOIN json_each(text) AS entry ON true
QUALIFY row_number() OVER (PARTITION BY origin, position, entry.key ORDER BY entry.id DESC) = 1
