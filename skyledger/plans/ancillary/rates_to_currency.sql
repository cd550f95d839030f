-- Factors into USD within the fee window and into COP on all dates.
WITH rates AS (
    SELECT 'USD' AS target, factor_date, from_currency_code, exchange_factor FROM fx_rates
    WHERE to_currency_code = 'USD' AND factor_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT 'COP' AS target, factor_date, from_currency_code, exchange_factor FROM fx_rates
    WHERE to_currency_code = 'COP'
)
SELECT target, factor_date, from_currency_code, exchange_factor FROM rates
