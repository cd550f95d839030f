-- Fewest sold segments from LAD to each reachable airport, with the smallest last stop.
WITH RECURSIVE edges AS (
    SELECT DISTINCT segment_origin AS src, segment_dest AS dst
    FROM sold_segments
    WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS')
      AND segment_origin IS NOT NULL AND segment_dest IS NOT NULL AND segment_origin <> segment_dest
),
walk(airport, hops) AS (
    SELECT 'LAD', 0
    UNION
    SELECT e.dst, w.hops + 1
    FROM walk w JOIN edges e ON e.src = w.airport
    WHERE w.hops < (SELECT COUNT(DISTINCT src) FROM edges)
),
best AS (
    SELECT airport, MIN(hops) AS hops FROM walk GROUP BY airport
)
SELECT b.airport, CAST(b.hops AS INTEGER) AS hops,
    CASE WHEN b.hops <= 1 THEN NULL ELSE (
        SELECT MIN(e.src) FROM edges e JOIN best p ON p.airport = e.src
        WHERE e.dst = b.airport AND p.hops = b.hops - 1
    ) END AS via
FROM best b
