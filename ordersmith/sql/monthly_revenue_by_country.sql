SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, country, count(*)::BIGINT AS orders,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue
FROM ({{_clean_orders}})
GROUP BY 1, country
