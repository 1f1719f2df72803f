WITH events AS MATERIALIZED {{clean_events}},
names AS (
    SELECT name, bool_or(listed) AS listed,
           trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS plain
    FROM (
        SELECT name, true AS listed FROM suppliers
        UNION ALL
        SELECT supplier, false FROM events WHERE event_type IN ('order_created', 'order_delayed')
    )
    GROUP BY name
), kept AS (
    SELECT name, first(name) OVER (PARTITION BY plain ORDER BY listed DESC, uses DESC NULLS LAST, name) AS supplier
    FROM names LEFT JOIN (SELECT supplier AS name, count(*) AS uses FROM events GROUP BY supplier) USING (name)
), sums AS (
    SELECT fact, day, supplier, count(*) AS merged_rows, sum(event_count)::BIGINT AS n,
           sum(total_qty)::BIGINT AS total_qty, max(avg_delay_days) AS lone_mean,
           sum((avg_delay_days::DECIMAL(18, 4) * 10000)::HUGEINT * event_count) AS units
    FROM {{merged_facts}} JOIN kept USING (name)
    WHERE fact <> 'inventory_alerts'
    GROUP BY fact, day, supplier
)
SELECT fact, day, supplier, merged_rows, n AS event_count, total_qty,
       if(merged_rows = 1 OR fact = 'orders_created', lone_mean,
          coalesce(sign(units) * ((2 * abs(units) + abs(n)) // (2 * nullif(n, 0))), 0)::DECIMAL(18, 0) * 0.0001
       )::DECIMAL(10, 4) AS avg_delay_days
FROM sums
