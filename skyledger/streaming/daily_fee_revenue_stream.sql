-- Daily Fee lines and amounts per fee booking date and currency over every consumed line.
SELECT fee_book_date, currency_code, COUNT(*) AS lines,
    CAST(SUM(COALESCE(fee, 0)) AS DECIMAL(38, 4)) AS fee,
    CAST(SUM(COALESCE(ancillary_revenue, 0)) AS DECIMAL(38, 4)) AS revenue
FROM ancillary_fees
WHERE pnr_mapping = 'Fee'
GROUP BY 1, 2
