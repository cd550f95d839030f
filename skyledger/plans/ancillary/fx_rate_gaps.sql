-- Missing, repeated and conflicting rate days per currency pair.
WITH per_day AS (
    SELECT from_currency_code, to_currency_code, factor_date,
        COUNT(*) AS n, COUNT(DISTINCT exchange_factor) AS k
    FROM fx_rates
    GROUP BY 1, 2, 3
)
SELECT from_currency_code, to_currency_code, MIN(factor_date) AS first_date, MAX(factor_date) AS last_date,
    CAST(datediff('day', MIN(factor_date), MAX(factor_date)) + 1 AS INTEGER) AS days,
    CAST(datediff('day', MIN(factor_date), MAX(factor_date)) + 1 - COUNT(*) AS INTEGER) AS missing,
    CAST(COUNT(*) FILTER (WHERE n > 1) AS INTEGER) AS repeated,
    CAST(COUNT(*) FILTER (WHERE k > 1) AS INTEGER) AS conflicting
FROM per_day
GROUP BY 1, 2
