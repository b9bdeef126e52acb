-- needs: _register
WITH located AS (
  SELECT site_id, road_type, functional_area, easting_uk_grid AS x, northing_uk_grid AS y
  FROM dim_loc WHERE easting_uk_grid IS NOT NULL AND northing_uk_grid IS NOT NULL
),
lines AS (
  SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) AS squared FROM road_segments
),
along AS (
  SELECT s.site_id, s.x, s.y, l.*,
         greatest(0.0, least(1.0, CASE WHEN squared > 0 THEN ((s.x - x1) * dx + (s.y - y1) * dy) / squared ELSE 0.0 END)) AS part
  FROM located s CROSS JOIN lines l
),
nearest AS (
  SELECT site_id, min({'d': sqrt((x - CASE WHEN part = 1 THEN x2 ELSE x1 + part * dx END) ** 2
                            + (y - CASE WHEN part = 1 THEN y2 ELSE y1 + part * dy END) ** 2), 'segment_id': segment_id,
                       'road_class': road_class}) AS n
  FROM along GROUP BY site_id
),
edges AS (
  SELECT zone, ring[i].x AS x0, ring[i].y AS y0, ring[i + 1].x AS x1, ring[i + 1].y AS y1
  FROM (SELECT zone, ring, unnest(range(1, len(ring))) AS i FROM zones) r
),
inside AS (
  SELECT site_id, min(zone) AS zone FROM (
    SELECT s.site_id, e.zone
    FROM located s JOIN edges e ON (e.y0 > s.y) <> (e.y1 > s.y) AND s.x < e.x0 + (e.x1 - e.x0) * (s.y - e.y0) / (e.y1 - e.y0)
    GROUP BY s.site_id, e.zone HAVING count(*) % 2 = 1
  ) c GROUP BY site_id
),
matched AS (
  SELECT l.site_id, n.segment_id, n.d AS distance_m, l.road_type, l.functional_area, i.zone,
         CASE WHEN n.road_class IS NULL THEN 'Unclassified'
              WHEN n.road_class IN ('Local Road', 'Local Access Road') THEN 'Local Street'
              WHEN n.road_class = 'Restricted Local Access Road' THEN 'Motor vehicle-free' ELSE n.road_class END AS network_road_type
  FROM located l JOIN nearest USING (site_id) LEFT JOIN inside i USING (site_id)
)
SELECT site_id, segment_id, distance_m, network_road_type, network_road_type = road_type AS road_type_agrees, zone,
       zone = functional_area AS area_agrees
FROM matched
