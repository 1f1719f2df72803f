WITH links AS (SELECT *, count(*) OVER (PARTITION BY supplier) AS size FROM {{links}} QUALIFY size >= 3)
SELECT a.supplier AS supplier_a, b.supplier AS supplier_b, count(*) AS shared_skus,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM links a JOIN links b ON a.sku = b.sku AND a.supplier < b.supplier
GROUP BY a.supplier, b.supplier, a.size, b.size
HAVING similarity >= 0.5
