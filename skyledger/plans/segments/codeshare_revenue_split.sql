-- Own and shared segment revenue per operating carrier and issue year.
SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, operating_carrier, codeshare_type,
    COUNT(*) AS segments,
    CAST(SUM(segment_pax) AS BIGINT) AS pax,
    CAST(SUM(COALESCE(gross_revenue, 0)) AS DECIMAL(38, 4)) AS revenue,
    CAST(SUM(COALESCE(revenue_yqyr, 0)) AS DECIMAL(38, 4)) AS yqyr
FROM sold_segments
WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS')
GROUP BY 1, 2, 3
