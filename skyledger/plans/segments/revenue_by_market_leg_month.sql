-- Gross revenue, passengers and distinct tickets per direction-free market leg and issue month.
SELECT
    CASE WHEN left(segment_origin || segment_dest, 3) > left(segment_dest, 3)
        THEN segment_dest || '-' || segment_origin
        ELSE segment_origin || '-' || segment_dest END AS market_leg,
    CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(month(issue_date) AS INTEGER) AS issue_month,
    CAST(SUM(segment_pax) AS BIGINT) AS pax,
    COUNT(DISTINCT ticket_no) AS tickets,
    CAST(SUM(gross_revenue) AS DECIMAL(38, 4)) AS revenue
FROM sold_segments
WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS')
GROUP BY 1, 2, 3
