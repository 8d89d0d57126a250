SELECT
    source_file, line_no, received_at, remarks,
    order_id AS raw_order_id, customer_id AS raw_customer_id, country AS raw_country,
    order_date AS raw_order_date, amount AS raw_amount, status AS raw_status,
    trim(order_id, {{_whitespace}}) AS t_order_id,
    trim(customer_id, {{_whitespace}}) AS t_customer_id,
    trim(country, {{_whitespace}}) AS t_country,
    trim(order_date, {{_whitespace}}) AS t_order_date,
    trim(replace(amount, ',', ''), {{_whitespace}}) AS t_amount,
    trim(status, {{_whitespace}}) AS t_status
FROM raw_orders
