-- Consolidated fee rows with itinerary columns of every matching passenger-leg row.
WITH consolidated AS (
    SELECT record_locator, booking_number, passenger_id, leg_id, fee_code, fee_description, pnr_mapping,
        sales_channel AS rv_sales_channel, fee_sales_channel, booking_book_date, fee_book_date, flight_status, airline_code,
        flight_number, journey, market_journey, leg, market_leg, departure_airport, arrival_airport,
        type_d_i, type_d_i_journey, departure_date, initial_payment_description, owning_carrier_code,
        fee_book_agent, currency_code,
        CAST(SUM(DISTINCT fee_count_leg) AS BIGINT) AS fee_count_leg,
        CAST(SUM(DISTINCT fee_count_journey) AS BIGINT) AS fee_count_journey,
        CAST(SUM(COALESCE(fee, 0)) AS DECIMAL(38, 4)) AS fee,
        CAST(SUM(COALESCE(fee_waiver, 0)) AS DECIMAL(38, 4)) AS fee_waiver,
        CAST(SUM(COALESCE(ancillary_revenue, 0)) AS DECIMAL(38, 4)) AS ancillary_revenue
    FROM ancillary_fees
    WHERE fee_book_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30' AND pnr_mapping = 'Fee'
    GROUP BY record_locator, booking_number, passenger_id, leg_id, fee_code, fee_description, pnr_mapping,
        sales_channel, fee_sales_channel, booking_book_date, fee_book_date, flight_status, airline_code,
        flight_number, journey, market_journey, leg, market_leg, departure_airport, arrival_airport,
        type_d_i, type_d_i_journey, departure_date, initial_payment_description, owning_carrier_code,
        fee_book_agent, currency_code
),
legs AS (
    SELECT DISTINCT record_locator, booking_number, passenger_id, leg_id, booking_book_date, airline_code,
        flight_number, leg, departure_date, booking_class, origination, connecting_airport
    FROM pnr_legs
    WHERE booking_book_date BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
)
SELECT a.*, p.booking_class, p.origination, p.connecting_airport
FROM consolidated a
LEFT JOIN legs p ON p.record_locator = a.record_locator AND p.booking_number = a.booking_number
    AND p.passenger_id = a.passenger_id AND p.leg_id = a.leg_id
