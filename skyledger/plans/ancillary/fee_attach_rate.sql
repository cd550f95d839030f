-- Share of passenger-legs that bought at least one Fee line, per departure month and leg.
WITH legs AS (
    SELECT record_locator, passenger_id, leg_id, MIN(departure_date) AS departure_date, MIN(leg) AS leg
    FROM pnr_legs
    WHERE record_locator IS NOT NULL AND passenger_id IS NOT NULL AND leg_id IS NOT NULL
    GROUP BY 1, 2, 3
), buyers AS (
    SELECT DISTINCT record_locator, passenger_id, leg_id FROM ancillary_fees WHERE pnr_mapping = 'Fee'
), grouped AS (
    SELECT CAST(year(l.departure_date) AS INTEGER) AS dep_year, CAST(month(l.departure_date) AS INTEGER) AS dep_month,
        l.leg, COUNT(*) AS legs, COUNT(b.record_locator) AS buyers
    FROM legs l
    LEFT JOIN buyers b ON b.record_locator = l.record_locator AND b.passenger_id = l.passenger_id AND b.leg_id = l.leg_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN legs = 0 THEN NULL ELSE CAST(buyers AS DOUBLE) / CAST(legs AS DOUBLE) END AS attach_rate
FROM grouped
