-- needs: _flows, _lengths
SELECT g.wave, g.functional_area, g.road_type, g.group_avg_flow, l.length / 1000.0 AS group_length_km,
       g.group_avg_flow * (l.length / 1000.0) AS weekday_cycle_km
FROM (
  SELECT wave, functional_area, road_type, avg(site_flow) AS group_avg_flow
  FROM (SELECT site_id, wave, functional_area, road_type, sum(avg_weekday_daily_flow) AS site_flow
        FROM flow_s GROUP BY site_id, wave, functional_area, road_type) s
  GROUP BY wave, functional_area, road_type
) g
LEFT JOIN lengths l ON g.functional_area = l.functional_area AND g.road_type = l.road_type
