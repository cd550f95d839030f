-- Rows loaded more than 30 days after their issue or booking date, per input table and business month.
WITH delays AS (
    SELECT 'sold_segments' AS source, issue_date AS day, datediff('day', issue_date, CAST(loaded_at AS DATE)) AS delay
    FROM sold_segments
    UNION ALL
    SELECT 'ancillary_fees', fee_book_date, datediff('day', fee_book_date, CAST(loaded_at AS DATE)) FROM ancillary_fees
    UNION ALL
    SELECT 'pnr_legs', booking_book_date, datediff('day', booking_book_date, CAST(loaded_at AS DATE)) FROM pnr_legs
),
grouped AS (
    SELECT source, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
        COUNT(*) AS rows,
        COUNT(*) FILTER (WHERE delay > 30) AS late_rows,
        CAST(MAX(delay) AS INTEGER) AS max_delay_days
    FROM delays
    GROUP BY 1, 2, 3
)
SELECT source, year, month, rows, late_rows, CAST(late_rows AS DOUBLE) / CAST(rows AS DOUBLE) AS late_share, max_delay_days
FROM grouped
