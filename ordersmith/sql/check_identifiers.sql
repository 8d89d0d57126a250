SELECT source_file, line_no, received_at, order_id, customer_id, country, order_date, amount, status, remarks
FROM raw_orders
WHERE trim(order_id, {{_whitespace}}) <> '' AND trim(customer_id, {{_whitespace}}) <> ''
