-- Lower median and maximum days from voucher creation to redemption per tax market.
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
)
SELECT COALESCE(m.market, 'none') AS market,
    COUNT(*) AS redeemed,
    CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY datediff('day', CAST(v.created_date AS DATE), CAST(v.redemption_date AS DATE))) AS INTEGER) AS median_days,
    CAST(MAX(datediff('day', CAST(v.created_date AS DATE), CAST(v.redemption_date AS DATE))) AS INTEGER) AS max_days
FROM voucher_redemptions v
LEFT JOIN book_market m ON m.record_locator = v.record_locator
WHERE v.redemption_date IS NOT NULL
GROUP BY 1
