-- Fee lines whose passenger-leg is absent from the booking legs, per fee booking month.
WITH known AS (
    SELECT DISTINCT record_locator, booking_number, passenger_id, leg_id FROM pnr_legs
)
SELECT CAST(year(f.fee_book_date) AS INTEGER) AS fee_year, CAST(month(f.fee_book_date) AS INTEGER) AS fee_month,
    COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE k.record_locator IS NULL) AS orphaned,
    CAST(SUM(CASE WHEN k.record_locator IS NULL THEN COALESCE(f.fee, 0) ELSE 0 END) AS DECIMAL(38, 4)) AS orphaned_fee
FROM ancillary_fees f
LEFT JOIN known k ON k.record_locator = f.record_locator AND k.booking_number = f.booking_number
    AND k.passenger_id = f.passenger_id AND k.leg_id = f.leg_id
GROUP BY 1, 2
