-- Flown legs of each passenger chained into trips (same airport, 0-2 days apart).
WITH legs AS (
    SELECT DISTINCT passenger_id, leg, departure_date FROM pnr_legs
    WHERE flight_status = 'Y' AND passenger_id IS NOT NULL AND leg IS NOT NULL AND departure_date IS NOT NULL
), flagged AS (
    SELECT *,
        CASE WHEN lag(right(leg, 3)) OVER w = left(leg, 3)
              AND datediff('day', lag(departure_date) OVER w, departure_date) BETWEEN 0 AND 2
            THEN 0 ELSE 1 END AS opens
    FROM legs
    WINDOW w AS (PARTITION BY passenger_id ORDER BY departure_date, leg)
), numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY passenger_id ORDER BY departure_date, leg
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
    FROM flagged
)
SELECT passenger_id, MIN(departure_date) AS start_date, MAX(departure_date) AS end_date,
    left(arg_min(leg, (departure_date, leg)), 3) AS trip_origin,
    right(arg_max(leg, (departure_date, leg)), 3) AS trip_dest,
    CAST(COUNT(*) AS INTEGER) AS legs
FROM numbered
GROUP BY passenger_id, trip
