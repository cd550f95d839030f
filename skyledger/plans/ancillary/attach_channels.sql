-- Channel groups of each distinct (booking channel, fee channel) pair in fee lines.
SELECT a.sales_channel, a.fee_sales_channel, cr.canal_venta AS rv_canal_venta, ca.canal_venta AS anc_canal_venta
FROM (SELECT DISTINCT sales_channel, fee_sales_channel FROM ancillary_fees) a
LEFT JOIN sales_channels ca ON a.fee_sales_channel = ca.sales_channel
LEFT JOIN sales_channels cr ON a.sales_channel = cr.sales_channel
