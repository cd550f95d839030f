-- Every voucher with creation, expiry and redemption times cut to dates.
WITH vouchers AS (
    SELECT voucher_id, type_d_i_voucher, record_locator_redimido, record_locator, leg_count,
        CAST(created_date AS DATE) AS created_date_utc, CAST(expiration AS DATE) AS expiration,
        CAST(redemption_date AS DATE) AS redemption_date
    FROM voucher_redemptions
)
SELECT * FROM vouchers
