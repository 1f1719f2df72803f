-- The stored facts of listed owners after a load of the enclosing `events`.
WITH loaded AS {{daily_facts}}, stored AS (SELECT * FROM {{stored_facts}} WHERE name IS NOT NULL)
SELECT loaded.*, coalesce(created_at, TIMESTAMP '2026-04-27') AS created_at,
       if(id IS NULL, 'inserted', 'replaced') AS action
FROM loaded LEFT JOIN stored USING (fact, day, name)
UNION ALL BY NAME
SELECT * EXCLUDE (id, owner_id), 'kept' AS action FROM stored ANTI JOIN loaded USING (fact, day, name)
