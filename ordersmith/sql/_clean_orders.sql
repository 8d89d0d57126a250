SELECT order_id, customer_id, country, order_date, amount, status, received_at, source_file, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, source_file, line_no) AS first_rank
    FROM ({{_normalized_orders}})
    WHERE {{_valid_rule}}
)
WHERE first_rank = 1
