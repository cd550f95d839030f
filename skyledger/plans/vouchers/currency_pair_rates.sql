-- USD-COP and COP-USD daily rates from 2021-01-01 through 2024-06-29.
WITH pair_rates AS (
    SELECT factor_date, from_currency_code, to_currency_code, exchange_factor
    FROM fx_rates
    WHERE factor_date >= DATE '2021-01-01' AND factor_date <= DATE '2024-06-29'
      AND ((from_currency_code = 'USD' AND to_currency_code = 'COP')
        OR (from_currency_code = 'COP' AND to_currency_code = 'USD'))
)
SELECT * FROM pair_rates
