SELECT {{_raw_columns}}
FROM ({{_normalized_orders}})
WHERE amount > 0
