SELECT order_date, run_date,
    CAST(sum(added) OVER (PARTITION BY order_date ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS DECIMAL(28, 2)) AS revenue_before,
    CAST(sum(added) OVER (PARTITION BY order_date ORDER BY run_date) AS DECIMAL(28, 2)) AS revenue_after,
    orders_added
FROM (
    SELECT order_date, CAST(timezone('UTC', received_at) AS DATE) AS run_date, sum(amount) AS added,
        count(*)::BIGINT AS orders_added
    FROM ({{_clean_orders}})
    GROUP BY ALL
)
