-- Fee lines per currency and those lacking a rate to COP or USD on their fee booking day.
WITH lines AS (
    SELECT currency_code, fee_book_date FROM ancillary_fees WHERE pnr_mapping = 'Fee'
), targets AS (
    SELECT 'COP' AS target UNION ALL SELECT 'USD'
), rate_days AS (
    SELECT DISTINCT factor_date, from_currency_code, to_currency_code FROM fx_rates
)
SELECT l.currency_code, t.target, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM rate_days r
        WHERE r.from_currency_code = l.currency_code AND r.to_currency_code = t.target
          AND r.factor_date = l.fee_book_date
    )) AS missing
FROM lines l CROSS JOIN targets t
GROUP BY 1, 2
