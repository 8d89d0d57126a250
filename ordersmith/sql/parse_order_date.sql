SELECT raw_order_date, any_value(order_date) AS order_date,
    any_value(CASE WHEN order_date IS NULL THEN NULL
        WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'Y-M-D'
        WHEN regexp_full_match(t_order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'M/D/Y'
        WHEN regexp_full_match(t_order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN 'Y/M/D'
        WHEN regexp_full_match(t_order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN 'D-M-Y' END) AS shape,
    count(*)::BIGINT AS rows
FROM (SELECT *, trim(raw_order_date, {{_whitespace}}) AS t_order_date FROM ({{_normalized_orders}}))
GROUP BY raw_order_date
