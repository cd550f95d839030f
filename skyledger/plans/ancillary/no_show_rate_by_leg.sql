WITH legs AS (
    SELECT min(departure_date) AS departs, min(leg) AS leg, count(*) FILTER (flight_status = 'Y') > 0 AS flown
    FROM pnr_legs
    GROUP BY record_locator, booking_number, passenger_id, leg_id
)
SELECT year(departs)::INT AS dep_year, month(departs)::INT AS dep_month,
       CASE WHEN left(leg, 3) < right(leg, 3) THEN left(leg, 3) || '-' || right(leg, 3)
            ELSE right(leg, 3) || '-' || left(leg, 3) END AS market_leg,
       count(*) AS booked, count(*) FILTER (flown) AS flown, count(*) FILTER (NOT flown) AS not_flown,
       avg((NOT flown)::INT) AS not_flown_share
FROM legs
GROUP BY ALL
