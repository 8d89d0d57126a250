SELECT order_id, row_number() OVER versions AS version, customer_id, country, order_date, amount, status,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM (
    SELECT *,
        row_number() OVER records = 1
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER records
        OR country IS DISTINCT FROM lag(country) OVER records
        OR order_date IS DISTINCT FROM lag(order_date) OVER records
        OR amount IS DISTINCT FROM lag(amount) OVER records
        OR status IS DISTINCT FROM lag(status) OVER records AS begins
    FROM ({{_normalized_orders}})
    WHERE order_id <> ''
    WINDOW records AS (PARTITION BY order_id ORDER BY received_at, source_file, line_no)
)
WHERE begins
WINDOW versions AS (PARTITION BY order_id ORDER BY received_at, source_file, line_no)
