SELECT c.order_id, c.customer_id, c.order_date, c.amount, c.status, l.status AS latest_status,
    l.received_at AS latest_received_at
FROM ({{_clean_orders}}) c
JOIN (
    SELECT order_id, status, received_at
    FROM ({{_normalized_orders}})
    WHERE status <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
) l ON l.order_id = c.order_id
WHERE l.status NOT IN ('PAID', 'SHIPPED')
