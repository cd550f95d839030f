-- Flight type of each distinct (airline code, flight number) in fee lines.
SELECT a.airline_code, a.flight_number, ft.flight_type_description
FROM (SELECT DISTINCT airline_code, flight_number FROM ancillary_fees) a
LEFT JOIN flight_types ft ON a.flight_number = ft.flight_number AND a.airline_code = ft.carrier
