source_file, line_no, received_at, raw_order_id AS order_id, raw_customer_id AS customer_id,
    raw_country AS country, raw_order_date AS order_date, raw_amount AS amount, raw_status AS status, remarks
