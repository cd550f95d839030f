WITH bought AS (
    SELECT record_locator, min(booking_book_date_local)::DATE AS day
    FROM voucher_sales WHERE payment_status = 'Approved' GROUP BY record_locator
), used AS (
    SELECT day, redemption_date IS NOT NULL AS redeemed,
           datediff('month', day, redemption_date::DATE) - (day(redemption_date) < day(day))::INT AS age
    FROM voucher_redemptions JOIN bought USING (record_locator)
), ages AS (
    SELECT unnest(range(0, 200)) AS months_since
)
SELECT year(day)::INT AS purchase_year, month(day)::INT AS purchase_month, months_since::INT AS months_since,
       count(*) AS vouchers, count(*) FILTER (redeemed AND age <= months_since) AS redeemed,
       avg((redeemed AND age <= months_since)::INT) AS redeemed_share
FROM used JOIN ages ON months_since < datediff('month', day, DATE '2024-06-30')
GROUP BY ALL
