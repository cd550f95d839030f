-- Promo or Structural passenger type of each booking class.
SELECT rbd, CASE WHEN rbd IN ('I', 'O', 'A') THEN 'Promo' ELSE 'Structural' END AS pax_type
FROM (SELECT DISTINCT rbd FROM sold_segments) r
