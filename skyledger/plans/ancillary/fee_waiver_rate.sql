-- Share of fee amount waived per fee code and currency over the fee window.
WITH grouped AS (
    SELECT fee_code, currency_code,
        CAST(SUM(COALESCE(fee, 0)) AS DECIMAL(38, 4)) AS fee,
        CAST(SUM(COALESCE(fee_waiver, 0)) AS DECIMAL(38, 4)) AS waived,
        COUNT(*) FILTER (WHERE fee_waiver > 0) AS lines_waived
    FROM ancillary_fees
    WHERE fee_book_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30' AND pnr_mapping = 'Fee'
    GROUP BY 1, 2
)
SELECT *, CASE WHEN fee = 0 THEN NULL ELSE CAST(waived AS DOUBLE) / CAST(fee AS DOUBLE) END AS waiver_share
FROM grouped
