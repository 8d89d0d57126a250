SELECT *, CASE WHEN base_reason IS NOT NULL THEN base_reason WHEN first_rank = 1 THEN 'kept' ELSE 'duplicate_id' END AS reason
FROM (
    SELECT *,
        CASE WHEN base_reason IS NULL THEN row_number() OVER (
            PARTITION BY order_id, base_reason IS NULL ORDER BY received_at, source_file, line_no) END AS first_rank
    FROM (
        SELECT *,
            CASE
                WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id'
                WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id'
                WHEN order_date IS NULL THEN 'bad_date'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN amount <= 0 THEN 'non_positive_amount'
                WHEN status IS NULL OR status NOT IN ('PAID', 'SHIPPED') THEN 'status_not_allowed'
            END AS base_reason
        FROM ({{_normalized_orders}})
    )
)
