-- needs: _flows
WITH opened AS (
  SELECT site_id, CAST(year(min(opened_on)) AS BIGINT) AS opening_year
  FROM scheme_openings WHERE opened_on IS NOT NULL GROUP BY site_id
)
SELECT site_id, opening_year, before_flow, after_flow,
       CASE WHEN before_flow <> 0 THEN round((after_flow - before_flow) / before_flow * 100.0 * 100.0) / 100.0 END
         AS pct_change
FROM (
  SELECT o.site_id, o.opening_year,
         avg(CASE WHEN f.year < o.opening_year THEN f.avg_weekday_daily_flow END) AS before_flow,
         avg(CASE WHEN f.year >= o.opening_year THEN f.avg_weekday_daily_flow END) AS after_flow
  FROM opened o LEFT JOIN (SELECT * FROM flow_c WHERE year IS NOT NULL) f ON o.site_id = f.site_id
  GROUP BY o.site_id, o.opening_year
) t
