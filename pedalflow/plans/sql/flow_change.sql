-- needs: _dominant
SELECT site_id, latest_flow, flow_last_year, flow_2019, flow_2015,
       CASE WHEN flow_last_year <> 0 THEN round((latest_flow - flow_last_year) / flow_last_year * 100.0 * 100.0) / 100.0 END
         AS pct_change_since_last_year,
       CASE WHEN flow_2019 <> 0 THEN round((latest_flow - flow_2019) / flow_2019 * 100.0 * 100.0) / 100.0 END
         AS pct_change_since_2019,
       CASE WHEN flow_2015 <> 0 THEN round((latest_flow - flow_2015) / flow_2015 * 100.0 * 100.0) / 100.0 END
         AS pct_change_since_2015
FROM (
  SELECT site_id, max(avg_weekday_daily_flow) AS latest_flow,
         max(CASE WHEN year = 2024 THEN avg_weekday_daily_flow END) AS flow_last_year,
         max(CASE WHEN year = 2019 THEN avg_weekday_daily_flow END) AS flow_2019,
         max(CASE WHEN year = 2015 THEN avg_weekday_daily_flow END) AS flow_2015
  FROM dominant GROUP BY site_id
) s
