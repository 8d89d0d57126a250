SELECT order_id, sum(copies)::BIGINT AS valid_rows, count(*)::BIGINT AS versions, count(*) > 1 AS conflicting
FROM (
    SELECT order_id, customer_id, country, order_date, amount, status, count(*) AS copies
    FROM ({{_normalized_orders}})
    WHERE {{_valid_rule}}
    GROUP BY ALL
)
GROUP BY order_id
HAVING sum(copies) >= 2
