-- needs: _lake
WITH site_flows AS (
  SELECT site_id, "mode", CAST(substr(wave, 1, 4) AS BIGINT) AS year, avg("count") AS flow
  FROM lake
  WHERE programme = 'cycleway' AND "day" = 'Weekday' AND time_s >= 21600 AND time_s < 79200 AND site_id IS NOT NULL
    AND "mode" IS NOT NULL AND "count" IS NOT NULL AND regexp_matches(substr(wave, 1, 4), '^[0-9]{4}$')
  GROUP BY site_id, "mode", year
),
opened AS (
  SELECT scheme, site_id, CAST(year(min(opened_on)) AS BIGINT) AS opening_year
  FROM scheme_openings WHERE opened_on IS NOT NULL GROUP BY scheme, site_id
),
control AS (SELECT * FROM site_flows WHERE site_id NOT IN (SELECT site_id FROM scheme_openings)),
changes AS (
  SELECT o.scheme, f.site_id, f."mode", o.opening_year,
         avg(CASE WHEN f.year >= o.opening_year THEN f.flow END) - avg(CASE WHEN f.year < o.opening_year THEN f.flow END) AS change
  FROM opened o JOIN site_flows f ON o.site_id = f.site_id
  GROUP BY o.scheme, f.site_id, f."mode", o.opening_year
),
control_changes AS (
  SELECT c."mode", y.opening_year,
         avg(CASE WHEN c.year >= y.opening_year THEN c.flow END) - avg(CASE WHEN c.year < y.opening_year THEN c.flow END) AS change
  FROM control c CROSS JOIN (SELECT DISTINCT opening_year FROM opened) y
  GROUP BY c."mode", y.opening_year
)
SELECT s.scheme, s."mode", count(*) AS sites, avg(s.change) AS change, avg(c.change) AS control_change,
       avg(s.change) - avg(c.change) AS net_change
FROM changes s JOIN control_changes c ON s."mode" = c."mode" AND s.opening_year = c.opening_year
WHERE s.change IS NOT NULL AND c.change IS NOT NULL
GROUP BY s.scheme, s."mode"
