SELECT {{_raw_columns}}
FROM ({{_normalized_orders}})
WHERE order_date IS NOT NULL AND amount IS NOT NULL
