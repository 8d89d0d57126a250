SELECT source_file, line_no, received_at, order_id, customer_id, country, order_date, amount, status
FROM ({{_normalized_orders}})
WHERE {{_valid_rule}}
