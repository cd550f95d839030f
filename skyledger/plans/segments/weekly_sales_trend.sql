-- Passengers and revenue per Sunday-start issue week and connection type, with the previous week's revenue.
WITH weekly AS (
    SELECT CAST(year(issue_date) AS INTEGER) AS year, CAST(strftime(issue_date, '%U') AS INTEGER) AS week,
        CASE WHEN left(routing, 7) IN (
            'LAD-ACC', 'LAD-CAB', 'LAD-CBT', 'LAD-CPT', 'LAD-DUE', 'LAD-FIH', 'LAD-GRU', 'LAD-HAV', 'LAD-JNB',
            'LAD-LIS', 'LAD-LOS', 'LAD-LUO', 'LAD-MAD', 'LAD-MPM', 'LAD-MSZ', 'LAD-NOV', 'LAD-OPO', 'LAD-PNR',
            'LAD-SDD', 'LAD-SPP', 'LAD-SVP', 'LAD-SZA', 'LAD-TMS', 'LAD-UGO', 'LAD-VHC', 'LAD-VPE', 'LAD-WDH',
            'ACC-LAD', 'CAB-LAD', 'CBT-LAD', 'CPT-LAD', 'DUE-LAD', 'FIH-LAD', 'GRU-LAD', 'HAV-LAD', 'JNB-LAD',
            'LIS-LAD', 'LOS-LAD', 'LUO-LAD', 'MAD-LAD', 'MPM-LAD', 'MSZ-LAD', 'NOV-LAD', 'OPO-LAD', 'PNR-LAD',
            'SDD-LAD', 'SPP-LAD', 'SVP-LAD', 'SZA-LAD', 'TMS-LAD', 'UGO-LAD', 'VHC-LAD', 'VPE-LAD', 'WDH-LAD'
        ) THEN 'Direct' ELSE 'Connection' END AS connection,
        CAST(SUM(segment_pax) AS BIGINT) AS pax,
        CAST(SUM(COALESCE(gross_revenue, 0)) AS DECIMAL(38, 4)) AS revenue
    FROM sold_segments
    WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS')
    GROUP BY 1, 2, 3
)
SELECT year, week, connection, pax, revenue,
    lag(revenue) OVER (PARTITION BY connection ORDER BY year, week) AS prev_revenue
FROM weekly
