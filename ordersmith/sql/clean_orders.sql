SELECT order_id, customer_id, country, order_date, amount, status
FROM ({{_clean_orders}})
