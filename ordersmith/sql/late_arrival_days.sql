SELECT order_date, count(*)::BIGINT AS orders,
    count(*) FILTER (WHERE date_diff('day', order_date, CAST(timezone('UTC', received_at) AS DATE)) >= 2)::BIGINT
        AS late_orders,
    max(received_at) AS last_received_at
FROM ({{_clean_orders}})
GROUP BY order_date
