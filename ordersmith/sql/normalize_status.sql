SELECT status AS raw_status, upper(trim(status, {{_whitespace}})) AS status,
    coalesce(upper(trim(status, {{_whitespace}})) IN ('PAID', 'SHIPPED'), false) AS accepted,
    count(*)::BIGINT AS rows
FROM raw_orders
GROUP BY status
