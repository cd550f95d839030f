WITH sold AS (
    SELECT issue_date, dep_date, segment_pax AS pax, gross_revenue AS revenue,
           CASE WHEN left(segment_origin, 3) > left(segment_dest, 3) THEN segment_dest || '-' || segment_origin
                ELSE segment_origin || '-' || segment_dest END AS market_leg
    FROM sold_segments
    WHERE document_type IN ('TICKET', 'EMDS') AND issue_date BETWEEN DATE '2019-01-01' AND DATE '2024-06-30'
), now AS (
    SELECT date_trunc('month', dep_date)::DATE AS month, market_leg, sum(pax) AS pax, sum(revenue) AS revenue
    FROM sold WHERE dep_date > DATE '2024-06-30' GROUP BY ALL
), earlier AS (
    SELECT (date_trunc('month', dep_date) + INTERVAL 1 YEAR)::DATE AS month, market_leg, sum(pax) AS pax, sum(revenue) AS revenue
    FROM sold WHERE issue_date <= DATE '2023-06-30' AND dep_date > DATE '2023-06-30' GROUP BY ALL
), final AS (
    SELECT (date_trunc('month', dep_date) + INTERVAL 1 YEAR)::DATE AS month, market_leg, sum(pax) AS pax
    FROM sold WHERE dep_date > DATE '2023-06-30' GROUP BY ALL
), keys AS (
    SELECT month, market_leg FROM now UNION SELECT month, market_leg FROM earlier
)
SELECT year(k.month)::INT AS dep_year, month(k.month)::INT AS dep_month, k.market_leg,
       coalesce(n.pax, 0)::BIGINT AS pax, coalesce(n.revenue, 0) AS revenue,
       coalesce(e.pax, 0)::BIGINT AS pax_year_earlier, coalesce(e.revenue, 0) AS revenue_year_earlier,
       CASE WHEN k.month < DATE '2025-07-01' THEN coalesce(f.pax, 0)::BIGINT END AS final_pax_year_earlier
FROM keys k
LEFT JOIN now n ON n.month = k.month AND n.market_leg IS NOT DISTINCT FROM k.market_leg
LEFT JOIN earlier e ON e.month = k.month AND e.market_leg IS NOT DISTINCT FROM k.market_leg
LEFT JOIN final f ON f.month = k.month AND f.market_leg IS NOT DISTINCT FROM k.market_leg
