-- Each agent's segments, passengers, revenue and share of the issue year's revenue.
WITH per_agent AS (
    SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, agent_name,
        COUNT(*) AS segments,
        CAST(SUM(segment_pax) AS BIGINT) AS pax,
        CAST(SUM(COALESCE(gross_revenue, 0)) AS DECIMAL(38, 4)) AS revenue
    FROM sold_segments
    WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS')
    GROUP BY 1, 2
)
SELECT issue_year, agent_name, segments, pax, revenue,
    CASE WHEN SUM(revenue) OVER (PARTITION BY issue_year) = 0 THEN NULL
        ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY issue_year) AS DOUBLE) END AS share
FROM per_agent
