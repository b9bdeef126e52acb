-- needs: _dominant
WITH per_year AS (
  SELECT site_id, year, avg(avg_weekday_daily_flow) AS flow FROM dominant
  WHERE year IS NOT NULL GROUP BY site_id, year
),
firsts AS (
  SELECT p.site_id, p.year AS first_year, p.flow AS base
  FROM per_year p JOIN (SELECT site_id, min(year) AS y FROM per_year GROUP BY site_id) m
    ON p.site_id = m.site_id AND p.year = m.y
)
SELECT p.site_id, p.year, p.flow, f.first_year,
       CASE WHEN f.base <> 0 THEN p.flow / f.base * 100.0 END AS index_first_year
FROM per_year p JOIN firsts f ON p.site_id = f.site_id
