-- Raw channel codes in bookings and fee lines with no channel group.
WITH codes AS (
    SELECT sales_channel FROM pnr_legs
    UNION ALL SELECT sales_channel FROM ancillary_fees
    UNION ALL SELECT fee_sales_channel FROM ancillary_fees
)
SELECT sales_channel, COUNT(*) AS rows
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM sales_channels s WHERE s.sales_channel = c.sales_channel)
GROUP BY 1
