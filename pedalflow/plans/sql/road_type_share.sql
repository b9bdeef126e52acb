-- needs: _volume
SELECT wave, road_type, cycle_km,
       CASE WHEN sum(cycle_km) OVER (PARTITION BY wave) <> 0 THEN cycle_km / sum(cycle_km) OVER (PARTITION BY wave) END
         AS share
FROM (SELECT wave, road_type, sum(weekday_cycle_km) AS cycle_km FROM volume
      WHERE weekday_cycle_km IS NOT NULL GROUP BY wave, road_type) t
