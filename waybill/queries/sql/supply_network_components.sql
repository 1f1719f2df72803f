WITH RECURSIVE edges AS MATERIALIZED {{edges}},
labels (kind, name, component) USING KEY (kind, name) AS (
    SELECT kind, name, min(if(kind = 'supplier', name, to_name)) FROM edges GROUP BY kind, name
    UNION ALL
    SELECT to_kind, to_name, min(changed.component)
    FROM labels changed
    JOIN edges ON edges.kind = changed.kind AND edges.name = changed.name
    JOIN recurring.labels known ON known.kind = to_kind AND known.name = to_name
    WHERE changed.component < known.component
    GROUP BY to_kind, to_name
)
SELECT *, count(*) FILTER (kind = 'supplier') OVER (PARTITION BY component) AS component_suppliers,
       count(*) FILTER (kind = 'sku') OVER (PARTITION BY component) AS component_skus
FROM labels
