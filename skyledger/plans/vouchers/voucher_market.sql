-- Tax market of each distinct coupon-book fee code.
SELECT fee_code, CASE
            WHEN fee_code IN ('FCDC5', 'FCDC8') THEN 'DOMCO'
            WHEN fee_code IN ('PPDP8', 'PPDP5') THEN 'DOMPE'
            WHEN fee_code IN ('PIDP3', 'PPIP5', 'FCIC3', 'FCIC5', 'FPIC8') THEN 'INT'
            ELSE 'Error'
        END AS market
FROM (SELECT DISTINCT fee_code FROM voucher_sales) c
