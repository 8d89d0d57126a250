SELECT raw_country, any_value(country) AS country, count(*)::BIGINT AS rows
FROM ({{_normalized_orders}})
GROUP BY raw_country
