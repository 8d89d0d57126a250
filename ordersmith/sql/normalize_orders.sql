SELECT source_file, line_no, order_id, customer_id, country, order_date, amount, status
FROM ({{_normalized_orders}})
