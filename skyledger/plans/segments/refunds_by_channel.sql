-- Issued and refunded segments and refund amounts per channel and issue month.
WITH grouped AS (
    SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(month(issue_date) AS INTEGER) AS issue_month, channel,
        COUNT(*) FILTER (WHERE document_type = 'TICKET') AS issued,
        COUNT(*) FILTER (WHERE document_type = 'REFUND') AS refunded,
        CAST(SUM(CASE WHEN document_type = 'REFUND' THEN COALESCE(gross_revenue, 0) ELSE 0 END) AS DECIMAL(38, 4)) AS refund_amount
    FROM sold_segments
    WHERE issue_date >= DATE '2019-01-01'
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN issued = 0 THEN NULL ELSE CAST(refunded AS DOUBLE) / CAST(issued AS DOUBLE) END AS refund_ratio
FROM grouped
