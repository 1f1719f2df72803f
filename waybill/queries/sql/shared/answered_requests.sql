-- The stored facts that each of the five typical requests returns.
SELECT request, facts.*
FROM (SELECT *, if(fact = 'inventory_alerts', 'HX-100', 'Orvatel Central Ltda') AS asked FROM {{stored_facts}}) facts,
     (VALUES ('all'), ('named'), ('week'), ('named_since'), ('other_case')) AS requests (request)
WHERE name IS NOT NULL AND CASE request
    WHEN 'all' THEN true
    WHEN 'named' THEN name = asked
    WHEN 'week' THEN day BETWEEN DATE '2026-02-02' AND DATE '2026-02-08'
    WHEN 'named_since' THEN name = asked AND day >= DATE '2026-02-16'
    ELSE name = lower(asked) AND day <= DATE '2026-02-15' END
