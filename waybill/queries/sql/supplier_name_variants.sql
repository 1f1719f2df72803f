WITH spellings AS (
    SELECT spelling, count(*) FILTER (NOT in_catalog) AS events, bool_or(in_catalog) AS listed,
           trim(regexp_replace(lower(nfc_normalize(spelling)), ' +', ' ', 'g'), ' ') AS plain
    FROM (
        SELECT supplier AS spelling, false AS in_catalog FROM {{clean_events}} WHERE supplier IS NOT NULL
        UNION ALL
        SELECT name, true FROM suppliers
    )
    GROUP BY spelling
)
SELECT spelling, first(spelling) OVER (PARTITION BY plain ORDER BY listed DESC, events DESC, spelling) AS preferred,
       events, listed
FROM spellings
QUALIFY count(*) OVER (PARTITION BY plain) > 1
