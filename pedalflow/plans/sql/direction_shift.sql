-- needs: _dominant
WITH per_dir AS (
  SELECT site_id, direction,
         sum(CASE WHEN year = 2019 THEN avg_weekday_daily_flow END) AS f0,
         sum(CASE WHEN year = 2024 THEN avg_weekday_daily_flow END) AS f1
  FROM dominant WHERE year IN (2019, 2024) GROUP BY site_id, direction
),
per_site AS (
  SELECT site_id,
         sum(CASE WHEN year = 2019 THEN avg_weekday_daily_flow END) AS t0,
         sum(CASE WHEN year = 2024 THEN avg_weekday_daily_flow END) AS t1,
         count(CASE WHEN year = 2019 THEN 1 END) AS n0,
         count(CASE WHEN year = 2024 THEN 1 END) AS n1
  FROM dominant GROUP BY site_id
)
SELECT d.site_id, d.direction, coalesce(d.f0, 0.0) / s.t0 AS share_y0, coalesce(d.f1, 0.0) / s.t1 AS share_y1,
       coalesce(d.f1, 0.0) / s.t1 - coalesce(d.f0, 0.0) / s.t0 AS share_change
FROM per_dir d JOIN per_site s ON d.site_id = s.site_id
WHERE s.n0 > 0 AND s.n1 > 0 AND s.t0 > 0 AND s.t1 > 0
