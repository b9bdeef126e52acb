-- needs: _enriched, _lengths
site_means AS (
  SELECT site_id, functional_area, road_type, wave, avg("count") AS site_mean
  FROM enriched_s
  WHERE "day" = 'Weekday' AND "mode" <> 'Pedestrians'
  GROUP BY site_id, functional_area, road_type, wave
),
volume AS (
  SELECT g.wave, g.functional_area, g.road_type, g.group_avg_flow, l.length / 1000.0 AS group_length_km,
         g.group_avg_flow * (l.length / 1000.0) AS weekday_cycle_km
  FROM (SELECT wave, functional_area, road_type, avg(site_mean) AS group_avg_flow
        FROM site_means GROUP BY wave, functional_area, road_type) g
  LEFT JOIN lengths l ON g.functional_area = l.functional_area AND g.road_type = l.road_type
)
