-- First pair, first airport and second airport of each routing, by character position.
SELECT routing, left(routing, 7) AS od, left(routing, 3) AS origin, right(left(routing, 7), 3) AS dest
FROM (SELECT DISTINCT routing FROM sold_segments) r
