SELECT sku_code, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       sum(low_stock_alerts)::BIGINT AS alerts, min(min_threshold)::BIGINT AS min_threshold,
       max(day) = (SELECT max(day) FROM inventory_alerts_daily) AS ongoing
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY sku_code ORDER BY day)::INT AS run
    FROM inventory_alerts_daily JOIN skus ON skus.id = sku_id
    WHERE low_stock_alerts > 0
)
GROUP BY sku_code, run
HAVING count(*) > 1
