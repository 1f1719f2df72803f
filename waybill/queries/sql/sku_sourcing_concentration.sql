SELECT sku, sum(units)::BIGINT AS total_qty, count(*) AS suppliers,
       first(supplier ORDER BY units DESC, supplier) AS top_supplier, max(share) AS top_share,
       sum(share * share) AS concentration
FROM (
    SELECT sku, supplier, sum(qty) AS units, sum(qty) / sum(sum(qty)) OVER (PARTITION BY sku) AS share
    FROM {{clean_events}}
    WHERE event_type = 'order_created' AND qty > 0 AND supplier <> '' AND sku <> ''
    GROUP BY sku, supplier
)
GROUP BY ALL
