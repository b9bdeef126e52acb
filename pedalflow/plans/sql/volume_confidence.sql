-- needs: _volume
WITH sampled AS (
  SELECT s.wave, s.functional_area, s.road_type, s.site_mean, l.length / 1000.0 AS km
  FROM site_means s JOIN lengths l ON s.functional_area = l.functional_area AND s.road_type = l.road_type
),
strata AS (
  SELECT wave, functional_area, road_type, any_value(km) AS km, count(*) AS n, avg(site_mean) AS m, var_samp(site_mean) AS v
  FROM sampled GROUP BY wave, functional_area, road_type
),
waves AS (SELECT wave, var_samp(site_mean) AS v FROM sampled GROUP BY wave),
parts AS (
  SELECT s.wave, s.functional_area, s.km, s.m * s.km AS cycle_km,
         s.km * s.km * CASE WHEN s.n > 1 THEN s.v ELSE w.v END / s.n AS variance
  FROM strata s JOIN waves w ON s.wave IS NOT DISTINCT FROM w.wave
),
totals AS (
  SELECT wave, functional_area, sum(cycle_km) AS cycle_km, sum(km) AS km,
         CASE WHEN count(variance) = count(*) THEN sqrt(sum(variance)) END AS std_error
  FROM parts GROUP BY wave, functional_area
  UNION ALL
  SELECT wave, NULL, sum(cycle_km), sum(km), CASE WHEN count(variance) = count(*) THEN sqrt(sum(variance)) END
  FROM parts GROUP BY wave
),
network AS (
  SELECT functional_area, sum(length) / 1000.0 AS km FROM lengths GROUP BY functional_area
  UNION ALL
  SELECT NULL, sum(length) / 1000.0 FROM lengths
)
SELECT t.wave, t.functional_area, t.cycle_km, t.std_error, t.cycle_km - 1.96 * t.std_error AS low_95,
       t.cycle_km + 1.96 * t.std_error AS high_95, CASE WHEN n.km <> 0 THEN t.km / n.km END AS sampled_share
FROM totals t JOIN network n ON t.functional_area IS NOT DISTINCT FROM n.functional_area
