WITH numbered AS (
    SELECT s, row_number() OVER (PARTITION BY s) AS copy, string_split(s.routing, '-') AS codes,
           regexp_full_match(coalesce(s.routing, ''), '[A-Z]{3}(-[A-Z]{3})+') AS readable
    FROM sold_segments s
), judged AS (
    SELECT s, unnest([
        CASE WHEN copy > 1 THEN 'repeat' END,
        CASE WHEN s.document_type NOT IN ('TICKET', 'EMDS') AND upper(trim(s.document_type)) IN ('TICKET', 'EMDS') THEN 'document' END,
        CASE WHEN s.ticket_no IS NULL THEN 'ticket' END,
        CASE WHEN NOT readable THEN 'routing' END,
        CASE WHEN s.segment_origin IS NULL OR s.segment_dest IS NULL
               OR (readable AND NOT list_contains(list_zip(codes[:-2], codes[2:]), (s.segment_origin, s.segment_dest))) THEN 'segment' END
    ]) AS reason
    FROM numbered
)
SELECT year(s.issue_date)::INT AS issue_year, month(s.issue_date)::INT AS issue_month, reason,
       count(*) AS rows, sum(coalesce(s.gross_revenue, 0)) AS revenue
FROM judged WHERE reason IS NOT NULL
GROUP BY ALL
