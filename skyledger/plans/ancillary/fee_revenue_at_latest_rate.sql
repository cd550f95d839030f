WITH fees AS (
    SELECT fee_book_date, currency_code, sum(coalesce(ancillary_revenue, 0)) AS revenue
    FROM ancillary_fees
    WHERE pnr_mapping = 'Fee' AND fee_book_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30'
    GROUP BY fee_book_date, currency_code, record_locator, booking_number, passenger_id, leg_id, fee_code, fee_description, pnr_mapping, sales_channel,
        fee_sales_channel, booking_book_date, flight_status, airline_code, flight_number, journey, market_journey, leg, market_leg,
        departure_airport, arrival_airport, type_d_i, type_d_i_journey, departure_date, initial_payment_description,
        owning_carrier_code, fee_book_agent
),
rates AS (
    SELECT DISTINCT factor_date, from_currency_code, exchange_factor FROM fx_rates WHERE to_currency_code = 'USD'
),
valued AS (
    SELECT fees.*, datediff('day', factor_date, fee_book_date) AS age, round(revenue * exchange_factor, 4) AS usd
    FROM fees ASOF LEFT JOIN rates ON currency_code = from_currency_code AND fee_book_date >= factor_date
)
SELECT
    year(fee_book_date)::INT AS fee_year, month(fee_book_date)::INT AS fee_month, currency_code,
    count(*) AS fees, count(*) FILTER (age = 0) AS on_day, count(*) FILTER (age > 0) AS carried, count(*) FILTER (age IS NULL) AS unvalued,
    max(age)::INT AS oldest_days,
    coalesce(sum(usd) FILTER (age = 0), 0)::DECIMAL(38, 4) AS usd_on_day,
    coalesce(sum(usd) FILTER (age > 0), 0)::DECIMAL(38, 4) AS usd_carried
FROM valued
GROUP BY 1, 2, 3
