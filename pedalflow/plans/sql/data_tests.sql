-- needs: _dominant
WITH change AS (
  SELECT site_id, max(avg_weekday_daily_flow) AS latest_flow FROM dominant GROUP BY site_id
)
SELECT 'not_null_site_id' AS test, count(*) FILTER (WHERE site_id IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE site_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM change
UNION ALL
SELECT 'not_null_latest_flow', count(*) FILTER (WHERE latest_flow IS NULL),
       CASE WHEN count(*) FILTER (WHERE latest_flow IS NULL) = 0 THEN 'pass' ELSE 'fail' END FROM change
