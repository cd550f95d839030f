-- Consolidated fee amounts in COP and USD at the fee booking date's rate.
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
rates AS (
    SELECT 'USD' AS target, factor_date, from_currency_code, exchange_factor FROM fx_rates
    WHERE to_currency_code = 'USD' AND factor_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT 'COP' AS target, factor_date, from_currency_code, exchange_factor FROM fx_rates
    WHERE to_currency_code = 'COP'
)
SELECT a.record_locator, a.passenger_id, a.leg_id, a.fee_code, a.fee_book_date, a.currency_code,
    cop.exchange_factor AS exchange_factor_cop, usd.exchange_factor AS exchange_factor_usd,
    CAST(round(CAST(a.fee AS DECIMAL(19, 4)) * cop.exchange_factor, 4) AS DECIMAL(38, 4)) AS fee_cop,
    CAST(round(CAST(a.fee_waiver AS DECIMAL(19, 4)) * cop.exchange_factor, 4) AS DECIMAL(38, 4)) AS fee_waiver_cop,
    CAST(round(CAST(a.ancillary_revenue AS DECIMAL(19, 4)) * cop.exchange_factor, 4) AS DECIMAL(38, 4)) AS ancillary_revenue_cop,
    CAST(round(CAST(a.fee AS DECIMAL(19, 4)) * usd.exchange_factor, 4) AS DECIMAL(38, 4)) AS fee_usd,
    CAST(round(CAST(a.fee_waiver AS DECIMAL(19, 4)) * usd.exchange_factor, 4) AS DECIMAL(38, 4)) AS fee_waiver_usd,
    CAST(round(CAST(a.ancillary_revenue AS DECIMAL(19, 4)) * usd.exchange_factor, 4) AS DECIMAL(38, 4)) AS ancillary_revenue_usd
FROM consolidated a
LEFT JOIN rates usd ON usd.target = 'USD' AND a.fee_book_date = usd.factor_date AND usd.from_currency_code = a.currency_code
LEFT JOIN rates cop ON cop.target = 'COP' AND a.fee_book_date = cop.factor_date AND cop.from_currency_code = a.currency_code
