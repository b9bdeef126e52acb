-- needs: _volume
SELECT functional_area, total_cycle_km, total_network_km,
       CASE WHEN total_network_km <> 0 THEN total_cycle_km / total_network_km END AS cycle_km_per_km
FROM (SELECT functional_area, sum(weekday_cycle_km) AS total_cycle_km, sum(group_length_km) AS total_network_km
      FROM volume GROUP BY functional_area) t
