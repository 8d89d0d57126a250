SELECT s.raw_country,
    CASE WHEN s.raw_country IS NULL OR trim(s.raw_country, {{_whitespace}}) = '' THEN 'UNKNOWN'
        ELSE coalesce(a.canonical, upper(trim(s.raw_country, {{_whitespace}}))) END AS country,
    s.rows
FROM (SELECT country AS raw_country, count(*)::BIGINT AS rows FROM raw_orders GROUP BY country) AS s
LEFT JOIN (
    SELECT lower(trim(alias, {{_whitespace}})) AS alias_key, min(trim(country, {{_whitespace}})) AS canonical
    FROM country_aliases GROUP BY 1
) AS a ON lower(trim(s.raw_country, {{_whitespace}})) = a.alias_key
