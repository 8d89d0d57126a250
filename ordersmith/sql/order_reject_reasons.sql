SELECT r.reason, coalesce(c.rows, 0)::BIGINT AS rows
FROM (VALUES ('missing_order_id'), ('missing_customer_id'), ('bad_date'), ('bad_amount'),
    ('non_positive_amount'), ('status_not_allowed'), ('duplicate_id'), ('kept')) AS r(reason)
LEFT JOIN (SELECT reason, count(*) AS rows FROM ({{_labelled_records}}) GROUP BY reason) AS c USING (reason)
