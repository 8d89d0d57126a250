SELECT
    (SELECT count(*) FROM raw_orders)::BIGINT AS rows_in,
    count(*)::BIGINT AS rows_clean,
    count(DISTINCT order_date)::BIGINT AS summary_days
FROM ({{_clean_orders}})
