-- Direction-free market key of each segment airport pair.
SELECT segment_origin, segment_dest,
    CASE WHEN left(segment_origin || segment_dest, 3) > left(segment_dest, 3)
        THEN segment_dest || '-' || segment_origin
        ELSE segment_origin || '-' || segment_dest END AS market_leg
FROM (SELECT DISTINCT segment_origin, segment_dest FROM sold_segments) pairs
