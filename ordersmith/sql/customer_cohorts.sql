SELECT first_month AS cohort_month, date_diff('month', first_month, order_date)::INT AS months_since,
    count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS orders,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS first_month
    FROM ({{_clean_orders}})
)
GROUP BY ALL
