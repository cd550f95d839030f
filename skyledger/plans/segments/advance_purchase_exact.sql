-- Advance purchase per (issue, departure) pair: days to the departure date, clamped 0-180.
SELECT issue_date, dep_date,
    CAST(CASE
        WHEN datediff('day', issue_date, dep_date) < 0 THEN 0
        WHEN datediff('day', issue_date, dep_date) > 180 THEN 180
        ELSE datediff('day', issue_date, dep_date)
    END AS INTEGER) AS ap_exact
FROM (SELECT DISTINCT issue_date, dep_date FROM sold_segments) pairs
