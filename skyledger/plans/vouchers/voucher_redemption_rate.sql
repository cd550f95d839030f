-- Vouchers issued, redeemed and expired unused per creation month and tax market.
WITH book_market AS (
    SELECT record_locator, MIN(CASE
            WHEN fee_code IN ('FCDC5', 'FCDC8') THEN 'DOMCO'
            WHEN fee_code IN ('PPDP8', 'PPDP5') THEN 'DOMPE'
            WHEN fee_code IN ('PIDP3', 'PPIP5', 'FCIC3', 'FCIC5', 'FPIC8') THEN 'INT'
            ELSE 'Error'
        END) AS market
    FROM voucher_sales
    WHERE payment_status = 'Approved'
    GROUP BY record_locator
),
grouped AS (
    SELECT CAST(year(v.created_date) AS INTEGER) AS created_year, CAST(month(v.created_date) AS INTEGER) AS created_month,
        COALESCE(m.market, 'none') AS market,
        COUNT(*) AS vouchers,
        COUNT(v.record_locator_redimido) AS redeemed,
        COUNT(*) FILTER (WHERE v.record_locator_redimido IS NULL AND CAST(v.expiration AS DATE) < DATE '2024-06-30') AS expired
    FROM voucher_redemptions v
    LEFT JOIN book_market m ON m.record_locator = v.record_locator
    GROUP BY 1, 2, 3
)
SELECT *, CAST(redeemed AS DOUBLE) / CAST(vouchers AS DOUBLE) AS redeemed_rate
FROM grouped
