SELECT order_id, customer_id, country, {{_iso_text}} AS order_date, CAST(amount AS VARCHAR) AS amount, status
FROM ({{_clean_orders}})
