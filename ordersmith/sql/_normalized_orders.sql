SELECT
    source_file, line_no, received_at, remarks,
    raw_order_id, raw_customer_id, raw_country, raw_order_date, raw_amount, raw_status, t_amount,
    t_order_id AS order_id,
    t_customer_id AS customer_id,
    CASE
        WHEN t_country IS NULL OR t_country = '' THEN 'UNKNOWN'
        WHEN lower(t_country) IN ('us', 'usa', 'u.s.a', 'united states') THEN 'USA'
        WHEN lower(t_country) IN ('uk', 'u.k', 'united kingdom') THEN 'UK'
        WHEN lower(t_country) IN ('gh', 'ghana') THEN 'GHANA'
        ELSE upper(t_country)
    END AS country,
    CASE
        WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CASE WHEN split_part(t_order_date, '-', 1)::INT >= 1 THEN try_cast(
                lpad(split_part(t_order_date, '-', 1), 4, '0') || '-' || lpad(split_part(t_order_date, '-', 2), 2, '0')
                || '-' || lpad(split_part(t_order_date, '-', 3), 2, '0') AS DATE) END
        WHEN regexp_full_match(t_order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CASE WHEN split_part(t_order_date, '/', 3)::INT >= 1 THEN try_cast(
                lpad(split_part(t_order_date, '/', 3), 4, '0') || '-' || lpad(split_part(t_order_date, '/', 1), 2, '0')
                || '-' || lpad(split_part(t_order_date, '/', 2), 2, '0') AS DATE) END
        WHEN regexp_full_match(t_order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
            THEN CASE WHEN split_part(t_order_date, '/', 1)::INT >= 1 THEN try_cast(
                lpad(split_part(t_order_date, '/', 1), 4, '0') || '-' || lpad(split_part(t_order_date, '/', 2), 2, '0')
                || '-' || lpad(split_part(t_order_date, '/', 3), 2, '0') AS DATE) END
        WHEN regexp_full_match(t_order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN CASE WHEN split_part(t_order_date, '-', 3)::INT >= 1 THEN try_cast(
                lpad(split_part(t_order_date, '-', 3), 4, '0') || '-' || lpad(split_part(t_order_date, '-', 2), 2, '0')
                || '-' || lpad(split_part(t_order_date, '-', 1), 2, '0') AS DATE) END
    END AS order_date,
    CASE WHEN regexp_full_match(t_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(t_amount AS DECIMAL(18, 2)) END AS amount,
    upper(t_status) AS status
FROM ({{_trimmed_orders}})
