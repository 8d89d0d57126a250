order_id IS NOT NULL AND order_id <> ''
    AND customer_id IS NOT NULL AND customer_id <> ''
    AND order_date IS NOT NULL
    AND amount IS NOT NULL AND amount > 0
    AND status IN ('PAID', 'SHIPPED')
