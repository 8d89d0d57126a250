SELECT {{_raw_columns}}
FROM ({{_normalized_orders}})
WHERE status IN ('PAID', 'SHIPPED')
