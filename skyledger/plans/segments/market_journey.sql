-- Direction-free journey key of each routing.
SELECT routing,
    CASE WHEN left(routing, 3) > right(left(routing, 7), 3)
        THEN right(left(routing, 7), 3) || '-' || left(routing, 3)
        ELSE left(routing, 3) || '-' || right(left(routing, 7), 3) END AS market_journey
FROM (SELECT DISTINCT routing FROM sold_segments) r
