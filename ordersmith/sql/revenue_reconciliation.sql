SELECT c.clean_total, s.summary_total, c.clean_days, s.summary_days,
    c.clean_total = s.summary_total AND c.clean_days = s.summary_days AS ties
FROM (SELECT CAST(sum(amount) AS DECIMAL(28, 2)) AS clean_total, count(DISTINCT order_date)::BIGINT AS clean_days
      FROM ({{_clean_orders}})) AS c,
     (SELECT CAST(sum(total_revenue) AS DECIMAL(28, 2)) AS summary_total, count(*)::BIGINT AS summary_days
      FROM ({{daily_revenue}})) AS s
