WITH bought AS (
    SELECT DISTINCT record_locator, booking_number, fee_code
    FROM ancillary_fees
    WHERE pnr_mapping = 'Fee' AND fee_book_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30'
), totals AS (
    SELECT fee_code, count(*) AS bookings FROM bought GROUP BY fee_code
), pairs AS (
    SELECT a.fee_code AS fee_code_a, b.fee_code AS fee_code_b, count(*) AS bookings
    FROM bought a JOIN bought b
      ON a.record_locator = b.record_locator AND a.booking_number = b.booking_number AND a.fee_code < b.fee_code
    GROUP BY ALL
)
SELECT fee_code_a, fee_code_b, p.bookings, a.bookings AS bookings_a, b.bookings AS bookings_b,
       p.bookings * (SELECT count(*) FROM (SELECT DISTINCT record_locator, booking_number FROM bought))::DOUBLE
           / (a.bookings::DOUBLE * b.bookings) AS lift
FROM pairs p JOIN totals a ON a.fee_code = fee_code_a JOIN totals b ON b.fee_code = fee_code_b
