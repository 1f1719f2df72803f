WITH RECURSIVE edges AS MATERIALIZED {{edges}},
origin AS (
    SELECT name
    FROM (SELECT DISTINCT name FROM edges WHERE kind = 'supplier')
    LEFT JOIN {{clean_events}} ON supplier = name AND event_type = 'order_delayed'
    GROUP BY name
    ORDER BY count(event_id) DESC, name
    LIMIT 1
),
reached (kind, name, hops, via) USING KEY (kind, name) AS (
    SELECT 'supplier', name, 0::BIGINT, NULL::VARCHAR FROM origin
    UNION ALL
    SELECT to_kind, to_name, min(ring.hops) + 1, min(ring.name)
    FROM reached ring
    JOIN edges ON edges.kind = ring.kind AND edges.name = ring.name
    ANTI JOIN recurring.reached known ON known.kind = to_kind AND known.name = to_name
    GROUP BY to_kind, to_name
)
SELECT * FROM reached
