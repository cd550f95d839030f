-- Monthly FMAU totals on flown regular flights departing 2022-01-01 to 2022-05-05.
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
),
rates AS (
    SELECT 'USD' AS target, factor_date, from_currency_code, exchange_factor FROM fx_rates
    WHERE to_currency_code = 'USD' AND factor_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT 'COP' AS target, factor_date, from_currency_code, exchange_factor FROM fx_rates
    WHERE to_currency_code = 'COP'
),
fact AS (
    SELECT a.record_locator, a.booking_number, a.passenger_id, a.leg_id, a.fee_code, a.fee_description,
        a.rv_sales_channel, cr.canal_venta AS rv_canal_venta, a.fee_sales_channel, ca.canal_venta AS anc_canal_venta,
        a.booking_book_date, a.fee_book_date, a.flight_status, a.airline_code, a.flight_number,
        ft.flight_type_description, p.origination, p.connecting_airport, a.journey, a.market_journey, a.leg,
        a.market_leg, a.departure_airport, a.arrival_airport, p.booking_class, a.type_d_i, a.type_d_i_journey,
        a.departure_date, a.initial_payment_description, a.owning_carrier_code, a.fee_book_agent,
        a.currency_code, cop.exchange_factor AS exchange_factor_cop, usd.exchange_factor AS exchange_factor_usd,
        CAST(SUM(a.fee_count_leg) AS BIGINT) AS fee_count_leg,
        CAST(SUM(a.fee_count_journey) AS BIGINT) AS fee_count_journey,
        CAST(round(SUM(CAST(a.fee AS DECIMAL(19, 4)) * cop.exchange_factor), 4) AS DECIMAL(38, 4)) AS fee_cop,
        CAST(round(SUM(CAST(a.fee_waiver AS DECIMAL(19, 4)) * cop.exchange_factor), 4) AS DECIMAL(38, 4)) AS fee_waiver_cop,
        CAST(round(SUM(CAST(a.ancillary_revenue AS DECIMAL(19, 4)) * cop.exchange_factor), 4) AS DECIMAL(38, 4)) AS ancillary_revenue_cop,
        CAST(round(SUM(CAST(a.fee AS DECIMAL(19, 4)) * usd.exchange_factor), 4) AS DECIMAL(38, 4)) AS fee_usd,
        CAST(round(SUM(CAST(a.fee_waiver AS DECIMAL(19, 4)) * usd.exchange_factor), 4) AS DECIMAL(38, 4)) AS fee_waiver_usd,
        CAST(round(SUM(CAST(a.ancillary_revenue AS DECIMAL(19, 4)) * usd.exchange_factor), 4) AS DECIMAL(38, 4)) AS ancillary_revenue_usd
    FROM consolidated a
    LEFT JOIN legs p ON p.record_locator = a.record_locator AND p.booking_number = a.booking_number
        AND p.passenger_id = a.passenger_id AND p.leg_id = a.leg_id
    LEFT JOIN sales_channels ca ON a.fee_sales_channel = ca.sales_channel
    LEFT JOIN sales_channels cr ON a.rv_sales_channel = cr.sales_channel
    LEFT JOIN flight_types ft ON a.flight_number = ft.flight_number AND a.airline_code = ft.carrier
    LEFT JOIN rates usd ON usd.target = 'USD' AND a.fee_book_date = usd.factor_date AND usd.from_currency_code = a.currency_code
    LEFT JOIN rates cop ON cop.target = 'COP' AND a.fee_book_date = cop.factor_date AND cop.from_currency_code = a.currency_code
    GROUP BY a.record_locator, a.booking_number, a.passenger_id, a.leg_id, a.fee_code, a.fee_description,
        a.rv_sales_channel, cr.canal_venta, a.fee_sales_channel, ca.canal_venta, a.booking_book_date,
        a.fee_book_date, a.flight_status, a.airline_code, a.flight_number, ft.flight_type_description,
        p.origination, p.connecting_airport, a.journey, a.market_journey, a.leg, a.market_leg,
        a.departure_airport, a.arrival_airport, p.booking_class, a.type_d_i, a.type_d_i_journey,
        a.departure_date, a.initial_payment_description, a.owning_carrier_code, a.fee_book_agent,
        a.currency_code, cop.exchange_factor, usd.exchange_factor
)

SELECT CAST(month(departure_date) AS INTEGER) AS departure_month,
    CAST(SUM(fee_count_leg) AS BIGINT) AS fee_count_leg,
    CAST(SUM(ancillary_revenue_usd) AS DECIMAL(38, 4)) AS ancillary_revenue_usd,
    CAST(SUM(ancillary_revenue_cop) AS DECIMAL(38, 4)) AS ancillary_revenue_cop
FROM fact
WHERE flight_status = 'Y' AND flight_type_description = 'Regular' AND ancillary_revenue_usd > 0
    AND fee_code = 'FMAU' AND departure_date BETWEEN DATE '2022-01-01' AND DATE '2022-05-05'
GROUP BY 1
ORDER BY 1
