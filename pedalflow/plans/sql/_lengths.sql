lengths AS (
  SELECT functional_area, road_type, coalesce(sum(length), 0.0) AS length
  FROM (
    SELECT zone_min AS functional_area,
           CASE WHEN road_class IS NULL THEN 'Unclassified'
                WHEN road_class IN ('Local Road', 'Local Access Road') THEN 'Local Street'
                WHEN road_class = 'Restricted Local Access Road' THEN 'Motor vehicle-free'
                ELSE road_class END AS road_type,
           length
    FROM network_lengths WHERE zone_min IS NOT NULL
  ) r
  GROUP BY functional_area, road_type
)
