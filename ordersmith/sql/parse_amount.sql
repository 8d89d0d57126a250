SELECT raw_amount, any_value(amount) AS amount, count(*)::BIGINT AS rows
FROM ({{_normalized_orders}})
GROUP BY raw_amount
