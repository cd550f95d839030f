-- Sales: tickets and EMDS documents issued on or after 2019-01-01, repeats kept.
SELECT *
FROM sold_segments
WHERE issue_date >= DATE '2019-01-01' AND document_type IN ('TICKET', 'EMDS')
