SELECT ingest_date, bronze_rows, incomplete_rows,
       bronze_rows - incomplete_rows - count(event_id) AS repeated_rows, count(event_id) AS silver_rows,
       count(DISTINCT [supplier, date::VARCHAR]) FILTER (event_type = 'order_created') AS orders_rows,
       count(DISTINCT [supplier]) FILTER (event_type = 'order_delayed') AS delays_rows,
       count(DISTINCT [sku]) FILTER (event_type = 'inventory_low') AS alerts_rows
FROM (
    SELECT ingest_date, count(*) AS bronze_rows,
           count(*) FILTER (event_id IS NULL OR event_type IS NULL OR timestamp IS NULL) AS incomplete_rows
    FROM bronze_events
    GROUP BY ALL
) LEFT JOIN {{silver_by_arrival}} USING (ingest_date)
GROUP BY ingest_date, bronze_rows, incomplete_rows
