-- needs: _flows
SELECT site_id, spring_flow, autumn_flow,
       CASE WHEN spring_flow <> 0 THEN round((autumn_flow - spring_flow) / spring_flow * 100.0 * 100.0) / 100.0 END
         AS pct_difference
FROM (
  SELECT site_id,
         avg(CASE WHEN season = 'spring' THEN avg_weekday_daily_flow END) AS spring_flow,
         avg(CASE WHEN season = 'autumn' THEN avg_weekday_daily_flow END) AS autumn_flow
  FROM (SELECT *, nullif(regexp_extract(lower(wave), 'spring|summer|autumn|winter'), '') AS season
        FROM (SELECT * FROM flow_s UNION ALL SELECT * FROM flow_c) u) f
  WHERE site_id IS NOT NULL
  GROUP BY site_id
) s
