-- Year, month and Sunday-start week of every issue or departure date.
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
    CAST(strftime(day, '%U') AS INTEGER) AS week
FROM (
    SELECT issue_date AS day FROM sold_segments
    UNION
    SELECT dep_date AS day FROM sold_segments
) days
WHERE day IS NOT NULL
