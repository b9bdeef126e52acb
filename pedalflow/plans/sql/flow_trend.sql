-- needs: _dominant
SELECT site_id, year, flow, prev_year, change,
       CASE WHEN prev_flow <> 0 THEN round(change / prev_flow * 100.0 * 100.0) / 100.0 END AS pct_change,
       CASE WHEN prev_year IS NULL THEN NULL WHEN change > 0 THEN 'growing' WHEN change < 0 THEN 'declining'
            WHEN change = 0 THEN 'stable' END AS trend,
       CASE WHEN base_flow <> 0 THEN flow / base_flow * 100.0 END AS index_2019
FROM (
  SELECT site_id, year, flow,
         lag(year) OVER (PARTITION BY site_id ORDER BY year) AS prev_year,
         lag(flow) OVER (PARTITION BY site_id ORDER BY year) AS prev_flow,
         flow - lag(flow) OVER (PARTITION BY site_id ORDER BY year) AS change,
         max(CASE WHEN year = 2019 THEN flow END) OVER (PARTITION BY site_id) AS base_flow
  FROM (SELECT site_id, year, avg(avg_weekday_daily_flow) AS flow FROM dominant
        WHERE year IS NOT NULL GROUP BY site_id, year) y
) t
