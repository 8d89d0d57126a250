SELECT raw_amount, amount_exact, amount, amount <> amount_exact AS changed
FROM (
    SELECT raw_amount,
        try_cast(t AS DECIMAL(28, 10)) AS amount_exact,
        try_cast(t AS DECIMAL(18, 2)) AS amount
    FROM (
        SELECT raw_amount, trim(replace(raw_amount, ',', ''), {{_whitespace}}) AS t
        FROM (SELECT DISTINCT amount AS raw_amount FROM raw_orders)
    )
    WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
WHERE amount IS NOT NULL
