-- Distinct passenger-leg itinerary rows booked from 2020-01-01 through 2024-06-30.
WITH legs AS (
    SELECT DISTINCT record_locator, booking_number, passenger_id, leg_id, booking_book_date, airline_code,
        flight_number, leg, departure_date, booking_class, origination, connecting_airport
    FROM pnr_legs
    WHERE booking_book_date BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
)
SELECT * FROM legs
