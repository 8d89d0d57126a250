SELECT order_id, raw_order_date, order_date, received_at,
    CASE WHEN regexp_full_match(trim(raw_order_date, {{_whitespace}}), '.*[0-9]{4}') AND other <= landed THEN other END AS likely_date,
    amount
FROM (
    SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS landed, try_cast(strftime(order_date, '%Y-%d-%m') AS DATE) AS other
    FROM ({{_clean_orders}}) JOIN (
        SELECT DISTINCT received_at, source_file, line_no, order_date AS raw_order_date FROM raw_orders
    ) USING (received_at, source_file, line_no)
)
WHERE order_date > landed
