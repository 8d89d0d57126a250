SELECT source_file, line_no, trim(order_id, {{_whitespace}}) AS order_id, trim(customer_id, {{_whitespace}}) AS customer_id
FROM raw_orders
