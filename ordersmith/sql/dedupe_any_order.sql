SELECT DISTINCT order_id
FROM ({{_normalized_orders}})
WHERE {{_valid_rule}}
