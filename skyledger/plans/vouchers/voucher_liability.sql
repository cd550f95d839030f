WITH priced AS (
    SELECT s.record_locator,
           CASE WHEN fee_code IN ('FCDC5', 'FCDC8') THEN 'DOMCO' WHEN fee_code IN ('PPDP8', 'PPDP5') THEN 'DOMPE'
                WHEN fee_code IN ('PIDP3', 'PPIP5', 'FCIC3', 'FCIC5', 'FPIC8') THEN 'INT' ELSE 'Error' END AS market,
           round(CASE currency_code WHEN 'COP' THEN fee_waiver ELSE fee_waiver * exchange_factor END, 4) AS cop,
           round(CASE currency_code WHEN 'USD' THEN fee_waiver ELSE fee_waiver * exchange_factor END, 4) AS usd
    FROM voucher_sales s LEFT JOIN fx_rates r
      ON factor_date = booking_book_date_local::DATE AND from_currency_code = currency_code
     AND (from_currency_code, to_currency_code) IN (('USD', 'COP'), ('COP', 'USD'))
     AND factor_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-29'
    WHERE payment_status = 'Approved'
), books AS (
    SELECT record_locator, max(cop) AS cop, max(usd) AS usd, min(market) AS market FROM priced GROUP BY record_locator
), vouchers AS (
    SELECT *, count(*) OVER (PARTITION BY record_locator) AS of_book FROM voucher_redemptions JOIN books USING (record_locator)
), month_ends AS (
    SELECT last_day(unnest(range(DATE '2015-01-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE) AS month_end
), owed AS (
    SELECT month_end, market, cop, usd, of_book, count(*) AS n
    FROM vouchers JOIN month_ends
      ON created_date::DATE <= month_end AND expiration::DATE > month_end
     AND (redemption_date IS NULL OR redemption_date::DATE > month_end)
    GROUP BY record_locator, month_end, market, cop, usd, of_book
)
SELECT month_end, market, sum(n)::BIGINT AS vouchers,
       sum(((cop * 10000)::HUGEINT * n * 2 + of_book) // (2 * of_book))::DECIMAL(34, 0) * 0.0001 AS value_cop,
       sum(((usd * 10000)::HUGEINT * n * 2 + of_book) // (2 * of_book))::DECIMAL(34, 0) * 0.0001 AS value_usd,
       coalesce(sum(n) FILTER (cop IS NULL OR usd IS NULL), 0)::BIGINT AS unpriced
FROM owed
GROUP BY ALL
