WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, weight / sum(weight) OVER (PARTITION BY kind, name) AS share FROM {{edges}}
), nodes AS MATERIALIZED (
    SELECT kind, name, coalesce(alerts / sum(alerts) OVER (), 0) AS base
    FROM (SELECT DISTINCT kind, name FROM edges)
    LEFT JOIN (
        SELECT 'sku' AS kind, sku AS name, count(*) AS alerts
        FROM {{clean_events}}
        WHERE event_type = 'inventory_low'
        GROUP BY sku
    ) USING (kind, name)
), scores AS (
    SELECT 0 AS step, kind, name, base AS score FROM nodes
    UNION ALL
    SELECT step + 1, nodes.kind, nodes.name, 0.15 * base + 0.85 * sum(score * share)
    FROM scores JOIN edges USING (kind, name) JOIN nodes ON nodes.kind = to_kind AND nodes.name = to_name
    WHERE step < 20
    GROUP BY step, nodes.kind, nodes.name, base
)
SELECT kind, name, score FROM scores WHERE step = 20
