-- Directional key origin-dest of each segment airport pair.
SELECT segment_origin, segment_dest, segment_origin || '-' || segment_dest AS leg
FROM (SELECT DISTINCT segment_origin, segment_dest FROM sold_segments) pairs
