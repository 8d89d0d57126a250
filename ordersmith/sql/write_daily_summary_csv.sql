SELECT {{_iso_text}} AS order_date, CAST(total_revenue AS VARCHAR) AS total_revenue,
    row_number() OVER (ORDER BY order_date)::BIGINT AS position
FROM ({{daily_revenue}})
