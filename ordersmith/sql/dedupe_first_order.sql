SELECT order_id, source_file, line_no, received_at
FROM (
    SELECT trim(order_id, {{_whitespace}}) AS order_id, source_file, line_no, received_at,
        row_number() OVER (PARTITION BY trim(order_id, {{_whitespace}}) ORDER BY received_at, source_file, line_no) AS first_rank
    FROM raw_orders
    WHERE trim(order_id, {{_whitespace}}) <> ''
)
WHERE first_rank = 1
