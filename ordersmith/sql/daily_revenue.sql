SELECT order_date, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue
FROM ({{_clean_orders}})
GROUP BY order_date
