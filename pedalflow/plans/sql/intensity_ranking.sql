-- needs: _rollup
SELECT a.wave, a.functional_area, a.intensity,
       CAST(dense_rank() OVER (PARTITION BY a.wave ORDER BY a.intensity DESC) AS INTEGER) AS rank,
       c.intensity AS city_intensity,
       CASE WHEN c.intensity IS NOT NULL THEN a.intensity < c.intensity END AS below_city
FROM rollup_out a
LEFT JOIN (SELECT wave, intensity FROM rollup_out WHERE level = 'city') c ON a.wave IS NOT DISTINCT FROM c.wave
WHERE a.level = 'area' AND a.intensity IS NOT NULL
