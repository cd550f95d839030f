-- Approved coupon-book purchases with market and price in COP and USD.
WITH pair_rates AS (
    SELECT factor_date, from_currency_code, to_currency_code, exchange_factor
    FROM fx_rates
    WHERE factor_date >= DATE '2021-01-01' AND factor_date <= DATE '2024-06-29'
      AND ((from_currency_code = 'USD' AND to_currency_code = 'COP')
        OR (from_currency_code = 'COP' AND to_currency_code = 'USD'))
),
approved AS (
    SELECT s.record_locator, s.payment_status, CAST(s.booking_book_date_local AS DATE) AS purchase_date,
        s.fee_code, s.fee_waiver, s.currency_code,
        CAST(round(CASE WHEN s.currency_code = 'COP' THEN s.fee_waiver ELSE e.exchange_factor * s.fee_waiver END, 4)
            AS DECIMAL(38, 4)) AS cop_sales,
        CAST(round(CASE WHEN s.currency_code = 'USD' THEN s.fee_waiver ELSE e.exchange_factor * s.fee_waiver END, 4)
            AS DECIMAL(38, 4)) AS usd_sales,
        CASE
            WHEN s.fee_code IN ('FCDC5', 'FCDC8') THEN 'DOMCO'
            WHEN s.fee_code IN ('PPDP8', 'PPDP5') THEN 'DOMPE'
            WHEN s.fee_code IN ('PIDP3', 'PPIP5', 'FCIC3', 'FCIC5', 'FPIC8') THEN 'INT'
            ELSE 'Error'
        END AS market
    FROM voucher_sales s
    LEFT JOIN pair_rates e ON CAST(s.booking_book_date_local AS DATE) = e.factor_date
        AND e.from_currency_code = s.currency_code
    WHERE s.payment_status = 'Approved'
)
SELECT * FROM approved
