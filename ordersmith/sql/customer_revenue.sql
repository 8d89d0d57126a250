SELECT customer_id, count(*)::BIGINT AS orders, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({{_clean_orders}})
GROUP BY customer_id
