SELECT order_date, total_revenue, row_number() OVER (ORDER BY order_date)::BIGINT AS position
FROM ({{daily_revenue}})
