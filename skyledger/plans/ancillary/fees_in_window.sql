-- Fee lines mapped as Fee booked from 2021-01-01 through the run date 2024-06-30.
SELECT *
FROM ancillary_fees
WHERE fee_book_date BETWEEN DATE '2021-01-01' AND DATE '2024-06-30' AND pnr_mapping = 'Fee'
