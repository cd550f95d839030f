-- Vouchers with no purchase, redeemed after expiry, or redeemed on an unknown booking, per creation year.
SELECT CAST(year(v.created_date) AS INTEGER) AS created_year,
    COUNT(*) AS vouchers,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM voucher_sales s WHERE s.record_locator = v.record_locator)) AS no_sale,
    COUNT(*) FILTER (WHERE v.redemption_date > v.expiration) AS late_redemption,
    COUNT(*) FILTER (WHERE v.record_locator_redimido IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM pnr_legs p WHERE p.record_locator = v.record_locator_redimido)) AS unknown_booking
FROM voucher_redemptions v
GROUP BY 1
