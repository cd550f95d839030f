-- Every voucher tied to its approved purchase and to each flown leg it was redeemed on.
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
),
vouchers AS (
    SELECT voucher_id, type_d_i_voucher, record_locator_redimido, record_locator, leg_count,
        CAST(created_date AS DATE) AS created_date_utc, CAST(expiration AS DATE) AS expiration,
        CAST(redemption_date AS DATE) AS redemption_date
    FROM voucher_redemptions
),
flown AS (
    SELECT record_locator, booking_book_date, departure_date, booking_class, leg, sales_channel
    FROM pnr_legs
    WHERE flight_status = 'Y' AND booking_book_date >= DATE '2021-01-01' AND booking_book_date <= DATE '2024-06-29'
),
linked AS (
    SELECT v.*, a.record_locator AS cuponera, a.purchase_date, a.fee_code, a.fee_waiver, a.currency_code,
        a.cop_sales, a.usd_sales, a.market, p.departure_date, p.booking_class, p.leg, p.sales_channel
    FROM vouchers v
    LEFT JOIN approved a ON v.record_locator = a.record_locator
    LEFT JOIN flown p ON v.record_locator_redimido = p.record_locator
)
SELECT voucher_id, cuponera, record_locator_redimido AS coupon, purchase_date, market, cop_sales, departure_date, leg
FROM linked
