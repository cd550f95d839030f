-- Flown booking legs booked from 2021-01-01 through 2024-06-29.
WITH flown AS (
    SELECT record_locator, booking_book_date, departure_date, booking_class, leg, sales_channel
    FROM pnr_legs
    WHERE flight_status = 'Y' AND booking_book_date >= DATE '2021-01-01' AND booking_book_date <= DATE '2024-06-29'
)
SELECT * FROM flown
