SELECT order_date, CAST(round(sum(amount), 2) AS DECIMAL(28, 2)) AS total_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, source_file, line_no) AS first_rank
    FROM (
        SELECT * REPLACE (CASE WHEN amount IS NOT NULL THEN try_cast(t_amount AS DECIMAL(28, 10)) END AS amount)
        FROM ({{_normalized_orders}})
    )
    WHERE {{_valid_rule}}
)
WHERE first_rank = 1
GROUP BY order_date
