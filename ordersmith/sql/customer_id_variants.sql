SELECT upper(replace(customer_id, '-', '')) AS account, customer_id, count(*)::BIGINT AS orders,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM ({{_clean_orders}})
GROUP BY customer_id
QUALIFY count(*) OVER (PARTITION BY upper(replace(customer_id, '-', ''))) > 1
