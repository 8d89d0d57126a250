SELECT order_id, customer_id, country, order_date, amount, status,
    row_number() OVER (ORDER BY received_at, source_file, line_no)::BIGINT AS position
FROM ({{_clean_orders}})
