SELECT country, count(*)::BIGINT AS orders, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_revenue
FROM ({{_clean_orders}})
WHERE country NOT IN ('USA', 'UK', 'GHANA', 'UNKNOWN')
GROUP BY country
