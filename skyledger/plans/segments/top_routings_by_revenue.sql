-- The ten routings with the most gross revenue in each issue month.
WITH totals AS (
    SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, CAST(month(issue_date) AS INTEGER) AS issue_month,
        routing,
        CAST(SUM(COALESCE(gross_revenue, 0)) AS DECIMAL(38, 4)) AS revenue,
        COUNT(*) AS segments
    FROM sold_segments
    WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS') AND routing IS NOT NULL
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY issue_year, issue_month ORDER BY revenue DESC, routing ASC) AS INTEGER) AS rank
    FROM totals
)
SELECT issue_year, issue_month, rank, routing, revenue, segments
FROM ranked
WHERE rank <= 10
