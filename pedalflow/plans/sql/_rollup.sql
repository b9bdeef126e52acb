-- needs: _volume
rollup_rows AS (
  SELECT wave, 'area' AS level, functional_area, sum(weekday_cycle_km) AS cycle_km, sum(group_length_km) AS network_km
  FROM volume GROUP BY wave, functional_area
  UNION ALL
  SELECT wave, 'city' AS level, NULL AS functional_area, sum(weekday_cycle_km), sum(group_length_km)
  FROM volume GROUP BY wave
),
rollup_out AS (
  SELECT wave, level, functional_area, cycle_km, network_km,
         CASE WHEN network_km <> 0 THEN cycle_km / network_km END AS intensity
  FROM rollup_rows
)
