-- Round trip (longer than one pair) or one way of each routing.
SELECT routing, CASE WHEN length(routing) > 7 THEN 'RT' ELSE 'OW' END AS type_of_trip
FROM (SELECT DISTINCT routing FROM sold_segments) r
