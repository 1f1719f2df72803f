WITH events AS {{clean_events}}
SELECT supplier, day, count(*) AS open_orders, coalesce(sum(qty), 0)::BIGINT AS open_qty,
       count(*) FILTER (expected_at::DATE <= day) AS overdue_orders
FROM {{orders}} JOIN {{arrival_days}} ON ordered_at::DATE <= day AND day < final_delivery::DATE
WHERE supplier IS NOT NULL
GROUP BY supplier, day
